"""Tests that token counts summed over pre-tokens match the tokenizer libraries' counts on full texts."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_DOCS, documents, deterministic_settings
from tests.support import ordered, get_physical_plan, rows
from tillwork.llm.queries import read_table
from tillwork.llm.token_counts import (
    ByteLevelBpe,
    LengthTable,
    SentencePieceBpe,
    TokenCounter,
    count_tokens,
)
from tillwork.llm.workers import resolve_tokenizer_path

EDGE_CASE_FRAGMENTS = [
    " ",
    " " * 17,
    "▁",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "\x1c",
    "the",
    "'s",
    "12",
    "Á",
    "<s>",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map("".join),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module", params=["piece_bpe_32k.model", "byte_bpe_50k.json"])
def tokenizer(request):
    """Return the tokenizer file name, our wrapper, and a reference token-count function from the library."""
    path = resolve_tokenizer_path(request.param)
    if path.suffix == ".model":
        model = SentencePieceProcessor(model_file=str(path))
        return (
            request.param,
            SentencePieceBpe(path.read_bytes()),
            lambda text: len(model.encode(text)),
        )
    model = Tokenizer.from_file(str(path))
    return (
        request.param,
        ByteLevelBpe(path.read_bytes()),
        lambda text: len(model.encode(text, None, False, False)),
    )


@deterministic_settings(500)
@given(TEXTS)
def test_pre_token_counts_sum_to_full_text_count(tokenizer, texts):
    _, model, reference_count = tokenizer
    pre_tokens = model.split(pa.array(texts, pa.binary()))
    assert pre_tokens.totals(
        model.lengths(pre_tokens.terms.take(pre_tokens.codes).to_pylist())
    ).tolist() == [*map(reference_count, texts)]


def test_length_table_returns_stored_lengths_and_zero_for_missing_keys():
    keys = [b"%d" % i for i in range(5000)]
    lengths = [i % 255 + 1 for i in range(5000)]
    assert LengthTable.of(keys, lengths).get([*keys, b"", b"5000"]).tolist() == [
        *lengths,
        0,
        0,
    ]
    assert LengthTable.of([], []).get([b"a"]).tolist() == [0]


@pytest.mark.parametrize("table_entries", [0, 1000])
def test_counts_are_independent_of_length_table_size(
    spark, samples, tokenizer, table_entries
):
    name, _, reference_count = tokenizer
    records = (
        rows(
            read_table(spark, samples / "sf0.001", "documents").select("doc_id", "text")
        )
        + EDGE_CASE_DOCS
    )
    docs = documents(spark, records)
    counts_df = count_tokens(docs, TokenCounter.prepare(docs, name, table_entries))
    assert rows(counts_df) == ordered(
        (doc_id, len((text or "").encode()), reference_count(text or ""))
        for doc_id, text in records
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_rejects_normalising_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter.prepare(documents(spark, []), "word_bpe_49k.json")
