"""Chat templating: encode conversations as token ids with a loss mask over the assistant's responses.

Each text is tokenised separately, and the template's control tokens are inserted between texts as
reserved ids. No token can therefore span a boundary, and no text can inject a control token. The loss
mask is a prefix sum that increments after a response's opening token and decrements at its closing
token. Control strings inside texts are also escaped, so the formatted string is as unambiguous as the ids.
"""

import base64
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.llm.workers import prepare_workers, resolve_tokenizer_path
from tillwork.operators.sequencing import running_total

# Chat template: the conversation start token, and the opening and closing markers for each role.
BEGIN = "<s>"
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
# For any other role, the role name goes between the first two markers and the text between the last two.
CUSTOM_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/TEXT]")
CONTROL_TOKENS = (BEGIN, *chain(*ROLE_MARKERS.values()), *CUSTOM_ROLE_MARKERS)
LOSS_ROLE = "assistant"

# GPT-2's pre-tokenisation pattern, applied before byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ESCAPE_PATTERN = re.compile(rf"\\|(?={'|'.join(map(re.escape, CONTROL_TOKENS))}).")
_UNESCAPE_PATTERN = re.compile(r"\\(.)")
# Long unbroken runs make the encoder slow or exhaust its stack, so longer runs than this are encoded in chunks.
_LONG_RUN_PATTERN = re.compile(r"(\s{4096}|\S{4096})")

_ENCODED_CHAT_SCHEMA = (
    "struct<input_ids: array<int>, loss_mask: array<boolean>, formatted: string>"
)
_DECODED_CHAT_SCHEMA = (
    "struct<turns: array<struct<role: string, text: string>>, loss_text: string>"
)


def escape(text: str) -> str:
    """Double each backslash, and insert a backslash after the first character of each control string."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse `escape`, returning the original text."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


class ChatCodec(NamedTuple):
    """A lossless byte-level tokenizer with `CONTROL_TOKENS` appended to its vocabulary."""

    encoding: tiktoken.Encoding
    reserved: dict[str, int]

    @classmethod
    def load(
        cls, ranks_file: str = "byte_bpe_50k.tiktoken", pattern: str = SPLIT_PATTERN
    ) -> "ChatCodec":
        """Load a codec from a BPE ranks file in tiktoken format."""
        entries = map(
            bytes.split, resolve_tokenizer_path(ranks_file).read_bytes().splitlines()
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        reserved = {
            token: id_
            for id_, token in enumerate(CONTROL_TOKENS, start=max(ranks.values()) + 1)
        }
        return cls(
            tiktoken.Encoding(
                "chat", pat_str=pattern, mergeable_ranks=ranks, special_tokens=reserved
            ),
            reserved,
        )

    def encode(self, turns: Iterable[tuple[str, str]], begins: bool) -> np.ndarray:
        """Encode (role, text) turns as token ids, prepending `BEGIN` if `begins` is true."""
        ids = [self.reserved[BEGIN]] if begins else []
        for role, text in turns:
            *open_markers, close_marker = ROLE_MARKERS.get(role, CUSTOM_ROLE_MARKERS)
            for open_marker, segment in zip(
                open_markers, (text,) if role in ROLE_MARKERS else (role, text)
            ):
                ids.append(self.reserved[open_marker])
                for chunk in _LONG_RUN_PATTERN.split(escape(segment)):
                    ids += self.encoding.encode_ordinary(chunk)
            ids.append(self.reserved[close_marker])
        return np.array(ids, np.int32)

    def loss_mask(self, ids: np.ndarray, learn_to_stop: bool) -> np.ndarray:
        """Return a mask that is true for `LOSS_ROLE` text tokens and, if `learn_to_stop`, their closing markers."""
        is_open, is_close = (
            ids == self.reserved[marker] for marker in ROLE_MARKERS[LOSS_ROLE]
        )
        depth = np.cumsum(is_open) - np.cumsum(is_close)
        return (depth > 0) & ~is_open | is_close & learn_to_stop

    def segments(self, ids: np.ndarray) -> Iterator[tuple[str, str]]:
        """Yield each control token in `ids` with the unescaped text between it and the next one."""
        marker_positions = np.flatnonzero(ids >= self.reserved[BEGIN]).tolist()
        for start, end in zip(marker_positions, [*marker_positions[1:], len(ids)]):
            text = self.encoding.decode(ids[start + 1 : end].tolist())
            yield CONTROL_TOKENS[ids[start] - self.reserved[BEGIN]], unescape(text)

    def turns(self, ids: np.ndarray) -> Iterator[tuple[str, str]]:
        """Decode token ids back into the (role, text) turns passed to `encode`."""
        role_by_marker = {
            open_marker: role for role, (open_marker, _) in ROLE_MARKERS.items()
        }
        for marker, text in self.segments(ids):
            if marker == CUSTOM_ROLE_MARKERS[0]:
                role_by_marker[CUSTOM_ROLE_MARKERS[1]] = text
            elif marker in role_by_marker:
                yield role_by_marker[marker], text


def format_chats(
    turns: DataFrame,
    codec: ChatCodec,
    part_bytes: int = 2**17,
    learn_to_stop: bool = False,
) -> DataFrame:
    """Tokenise (conv_id, turn, role, text) rows into (conv_id, part, is_full, input_ids, loss_mask, formatted).

    `formatted` is the token ids decoded as text. Conversations are split at turn boundaries into parts
    of about `part_bytes`, so a whole conversation never has to fit in one task. `part` increases from 0,
    and concatenating the parts in that order gives the full conversation. Most conversations have a single
    part; only a part with `is_full` set can be followed by another. Turns are never split or dropped.

    Turns are ordered by turn number (nulls last), with ties broken by role and text. Duplicate rows are kept.
    A null text or role is treated as empty. Rows with a null conv_id form a single conversation.
    """
    spark = turns.sparkSession
    prepare_workers(spark)
    broadcast_codec = spark.sparkContext.broadcast(codec)

    @F.arrow_udf(_ENCODED_CHAT_SCHEMA)
    def encode_batch(parts: pa.Array, roles: pa.Array, texts: pa.Array) -> pa.Array:
        local_codec = broadcast_codec.value
        rows = zip(parts.to_pylist(), roles.to_pylist(), texts.to_pylist())
        ids = [
            local_codec.encode(zip(*turn_fields), begins=part == 0)
            for part, *turn_fields in rows
        ]
        columns = {
            "input_ids": pa.array(ids, pa.list_(pa.int32())),
            "loss_mask": pa.array(
                [local_codec.loss_mask(row, learn_to_stop) for row in ids],
                pa.list_(pa.bool_()),
            ),
            "formatted": pa.array(
                [local_codec.encoding.decode(row.tolist()) for row in ids], pa.string()
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    # Wrap conv_id in a struct for null-safe grouping and joins. Each turn's size includes its marker bytes.
    keyed_turns = turns.selectExpr(
        "struct(conv_id) AS chat",
        "struct(turn IS NULL AS last, turn, nvl(string(role), '') AS role, nvl(string(text), '') AS text) AS said",
    )
    turn_bytes = F.expr(
        "bigint(octet_length(said.role)) + octet_length(said.text) + 16"
    )
    with_offsets = running_total(keyed_turns, "reached", turn_bytes, ["chat"], ["said"])
    parts = with_offsets.groupBy(
        "chat", F.floor((F.col("reached") - turn_bytes) / part_bytes).alias("part")
    )
    aggregated = parts.agg(
        F.sort_array(F.collect_list("said")).alias("said"),
        F.max("reached").alias("reached"),
    )
    encoded = aggregated.withColumn(
        "tokens", encode_batch("part", "said.role", "said.text")
    )
    is_full = F.floor(F.col("reached") / part_bytes) > F.col("part")
    return encoded.select("chat.conv_id", "part", is_full.alias("is_full"), "tokens.*")


def decode_chats(chats: DataFrame, codec: ChatCodec) -> DataFrame:
    """Decode the output of `format_chats` to inspect the model's actual inputs and training targets.

    Adds `turns` (the decoded role and text pairs) and `loss_text` (all text included in the loss), both unescaped.
    """
    prepare_workers(chats.sparkSession)
    broadcast_codec = chats.sparkSession.sparkContext.broadcast(codec)

    @F.arrow_udf(_DECODED_CHAT_SCHEMA)
    def decode_batch(input_ids: pa.Array, masks: pa.Array) -> pa.Array:
        local_codec = broadcast_codec.value
        turns = []
        loss_texts = []
        for id_list, mask in zip(input_ids, masks):
            ids = id_list.values.to_numpy()
            is_loss_or_control = mask.values.to_numpy(zero_copy_only=False) | (
                ids >= local_codec.reserved[BEGIN]
            )
            turns.append(list(local_codec.turns(ids)))
            loss_texts.append(
                "".join(
                    text for _, text in local_codec.segments(ids[is_loss_or_control])
                )
            )
        turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
        columns = {
            "turns": pa.array(turns, pa.list_(turn_type)),
            "loss_text": pa.array(loss_texts, pa.string()),
        }
        return pa.record_batch(columns).to_struct_array()

    decoded = decode_batch("input_ids", "loss_mask")
    return chats.withColumns({"turns": decoded.turns, "loss_text": decoded.loss_text})
