"""Test that chats round-trip through token ids, even when texts contain control tokens. All turns are synthetic."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import deterministic_settings, add_conflicting_columns
from tests.support import rows
from tillwork.llm.chat import (
    CONTROL_TOKENS,
    ChatCodec,
    escape,
    format_chats,
    decode_chats,
    unescape,
)
from tillwork.runtime import create_local_df

TEXTS = st.lists(
    st.sampled_from([*CONTROL_TOKENS, "\\", "<", "[", "/s>", "\n"])
    | st.text(max_size=3)
).map("".join)
TURNS = st.lists(
    st.tuples(st.sampled_from(["user", "assistant", "system"]) | TEXTS, TEXTS),
    max_size=5,
)


@pytest.fixture(scope="module")
def codec():
    return ChatCodec.load()


def conversations(spark, records):
    return add_conflicting_columns(
        create_local_df(
            spark, records, "conv_id bigint, turn bigint, role string, text string"
        )
    )


@deterministic_settings(200)
@given(TEXTS)
def test_escape_removes_control_tokens_and_is_reversible(text):
    assert not any(token in escape(text) for token in CONTROL_TOKENS)
    assert unescape(escape(text)) == text


@deterministic_settings(100)
@given(TURNS)
def test_encoding_round_trips_and_loss_mask_covers_only_assistant_turns(codec, turns):
    ids = codec.encode(turns, begins=True)
    assert list(codec.turns(ids)) == turns
    decoded_markers = re.findall(
        "|".join(map(re.escape, CONTROL_TOKENS)), codec.encoding.decode(ids.tolist())
    )
    assert decoded_markers == [marker for marker, _ in codec.segments(ids)]
    for eos in ("", "</s>"):
        loss_text = codec.encoding.decode(ids[codec.loss_mask(ids, bool(eos))].tolist())
        assert loss_text == "".join(
            escape(text) + eos for role, text in turns if role == "assistant"
        )


def test_null_tied_and_duplicate_turns_are_ordered_deterministically(spark, codec):
    records = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "assistant", "a</s>"),
        (1, -1, "system", None),
        (None, 0, None, "x"),
        (None, 0, None, "x"),
        (2, 0, "tool", "\\"),
    ]
    assert rows(
        format_chats(conversations(spark, records), codec).select(
            "conv_id", "part", "formatted"
        )
    ) == [
        (1, 0, r"<s><<SYS>><</SYS>>[ANSWER]a<\/s></s>[INST]b[/INST][INST]last[/INST]"),
        (2, 0, r"<s>[ROLE]tool[TEXT]\\[/TEXT]"),
        (None, 0, "<s>" + "[ROLE][TEXT]x[/TEXT]" * 2),
    ]


def test_large_conversation_is_split_losslessly_into_bounded_parts(
    spark, codec, either_way
):
    turns = [(["user", "assistant"][i % 2], f"turn {i} 우유") for i in range(2000)]
    turns += [("assistant", " " * 300_000 + "x" * 300_000), ("user", "")]
    records = [(7, i, *turn) for i, turn in enumerate(turns)] + [
        (i, 0, "user", "hi") for i in range(10, 60)
    ]
    chats_df = format_chats(conversations(spark, records), codec, part_bytes=2000)
    parts = rows(
        decode_chats(chats_df, codec)
        .where("conv_id = 7")
        .select("part", "turns", "loss_text", "formatted")
    )
    assert [tuple(turn) for part in parts for turn in part[1]] == turns
    assert "".join(part[2] for part in parts) == "".join(
        text for role, text in turns if role == "assistant"
    )
    assert [part[3].startswith("<s>") for part in parts] == [True] + [False] * (
        len(parts) - 1
    )
    assert max(len(part[1]) for part in parts) < 70


def test_new_part_starts_only_when_previous_part_is_full(spark, codec):
    # Each turn counts as 25 bytes, including its role and markers.
    records = [
        (n_turns, i, "user", "hello") for n_turns in (1, 2, 3) for i in range(n_turns)
    ]
    chats_df = format_chats(conversations(spark, records), codec, part_bytes=50)
    assert rows(chats_df.select("conv_id", "part", "is_full")) == [
        (1, 0, False),
        (2, 0, True),
        (3, 0, True),
        (3, 1, False),
    ]
