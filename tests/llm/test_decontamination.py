"""Test that the positional index matches exactly the same words as a brute-force sliding-window search."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    assert_columns_preserved,
    documents,
    prose,
    deterministic_settings,
)
from tests.support import ordered, rows, settings
from tillwork.llm.decontamination import (
    drop_contaminated,
    find_contaminated_spans,
    measure_contamination,
)
from tillwork.llm.postings import Phrases, build_index, build_segment, search_segment
from tillwork.llm.workers import BATCH_BYTES_SETTING
from tillwork.runtime import create_local_df

TEXTS = st.lists(
    st.lists(st.sampled_from(["a ", "A,", "b ", "é\n", "a", "_"]), max_size=14).map(
        "".join
    ),
    max_size=4,
)


def reference_split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_hits(text, item, width=13, slop=0):
    doc_words = reference_split_words(text)
    item_words = reference_split_words(item)
    hits = set()
    for window in {
        tuple(item_words[i : i + width])
        for i in range(max(len(item_words) - width + 1, bool(item_words)))
    }:
        for start in (i for i, word in enumerate(doc_words) if word == window[0]):
            candidates = enumerate(
                doc_words[start : start + len(window) + slop], start=start
            )
            positions = [
                next((i for i, word in candidates if word == target), None)
                for target in window
            ]
            hits.update(() if None in positions else range(start, positions[-1] + 1))
    return hits


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


@deterministic_settings(400)
@given(TEXTS.filter(len), TEXTS, st.integers(1, 4), st.integers(0, 2))
def test_segment_search_matches_sliding_window_reference(texts, items, width, slop):
    batch = pa.record_batch(
        {"key": list(range(len(texts))), "text": pa.array(texts, pa.binary())}
    )
    phrases = Phrases.of(
        pa.array(range(len(items)), pa.int64()), pa.array(items, pa.binary()), width
    )
    spans = search_segment(
        build_segment(batch).to_struct_array()[0], phrases, slop
    ).to_pylist()
    hits = [
        (span["key"], span["item_id"], pos)
        for span in spans
        for pos in range(span["start"], span["end"])
    ]
    assert sorted(hits) == [
        (key, item_id, pos)
        for key, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for pos in sorted(reference_hits(text, item, width, slop))
    ]


def test_contamination_metrics_match_reference_across_segments(spark, either_way):
    rng = random.Random(8)
    items = [(i, prose(-i, 30)) for i in (2, 10, 11)] + [
        (3, "very SAME"),
        (4, "?!"),
        (5, None),
        (None, "any id"),
    ]
    items += [items[0], (6, LONG_TEXT[-130:])]
    excerpts = [
        " ".join(rng.choice(items[:3])[1].split()[rng.randrange(20) :]).upper()
        for _ in range(80)
    ]
    records = [
        (i, f"{prose(i, 8 * i)} {excerpts[i]}; {excerpts[-i]}") for i in range(80)
    ] + EDGE_CASE_DOCS
    expected = []
    for doc_id, text in records:
        hits = {
            item_id: positions
            for item_id, item in items
            if (positions := reference_hits(text, item))
        }
        n_words = len(reference_split_words(text))
        n_hit = len(set().union(*hits.values()))
        matched_item_ids = sorted(
            str(item_id) for item_id in hits if item_id is not None
        )
        expected.append(
            (
                doc_id,
                n_words,
                n_hit,
                matched_item_ids,
                n_hit > 0 and 20 * n_hit >= n_words,
            )
        )

    with settings(spark, {BATCH_BYTES_SETTING: "10000"}):
        index = build_index(documents(spark, records))
    assert index.count() > 8
    assert rows(
        measure_contamination(index, benchmark(spark, items)).drop("key")
    ) == ordered(expected)


def test_span_search_supports_slop_and_multiple_blocks(spark):
    index = build_index(
        documents(
            spark,
            [
                (1, "so, to be or NOT to be"),
                (2, "to be, or maybe not, to be"),
                (3, "to"),
            ],
        )
    )
    benchmark_df = benchmark(
        spark, [(7, "to be or not to be"), (8, "be to"), (9, "so to")]
    )
    assert rows(
        find_contaminated_spans(index, benchmark_df, block_bytes=10).drop("key")
    ) == [(1, "7", 1, 7), (1, "9", 0, 2)]
    assert rows(find_contaminated_spans(index, benchmark_df, slop=1).drop("key")) == [
        (1, "7", 1, 7),
        (1, "9", 0, 2),
        (2, "7", 0, 7),
    ]
    with pytest.raises(ValueError, match="window"):
        find_contaminated_spans(index, benchmark_df, window_words=0)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    docs = documents(
        spark,
        [
            (1, "leak" + " w" * 19),
            (2, "leak" + " w" * 20),
            (None, "leak"),
            (None, "w"),
            (3, None),
        ],
    )
    filtered_df = drop_contaminated(docs, benchmark(spark, [(1, "leak")]))
    assert rows(filtered_df.selectExpr("doc_id", "length(text)")) == [
        (2, 44),
        (3, None),
        (None, 1),
    ]
    assert_columns_preserved(filtered_df, docs)
