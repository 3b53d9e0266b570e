"""Test that shared lines are kept only in their first document, with both broadcast and shuffle-based lookups."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_DOCS, assert_columns_preserved, documents
from tests.support import ordered, rows
from tillwork.llm import line_dedup
from tillwork.llm.line_dedup import (
    BROADCAST_BYTES,
    dedup_lines,
    drop_shared_lines,
    build_line_index,
)
from tillwork.llm.perfect_hash import PerfectHash

LOOKUP_STRATEGIES = pytest.mark.parametrize(
    "broadcast_bytes", [BROADCAST_BYTES, 0], ids=["in place", "at the shards"]
)


def reference_dedup(records, min_documents=2):
    def normalise_line(line):
        return line.encode().strip().lower().decode()

    docs_by_line = defaultdict(list)
    for doc_id, text in records:
        for line_key in {normalise_line(line) for line in (text or "").split("\n")}:
            docs_by_line[line_key].append((doc_id is None, doc_id))

    def should_keep(line, doc_id):
        matching_docs = docs_by_line[normalise_line(line)]
        return (
            len(normalise_line(line)) < 10
            or len(matching_docs) < min_documents
            or min(set(matching_docs))[1] == doc_id
        )

    for doc_id, text in records:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(line, doc_id)]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


@pytest.mark.parametrize("count", [1, 2, 64, 50_000])
def test_perfect_hash_maps_keys_to_contiguous_slots(count):
    keys = np.random.default_rng(count).integers(-(2**63), 2**63, (2 * count, 2))
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys[:count])
    assert sorted(perfect_hash.slots(keys[:count])) == list(range(count))
    assert perfect_hash.slots(keys[count:]).max() < count
    assert 64 * len(perfect_hash.bits) < 4 * count + 256


def test_line_keys_normalise_ascii_case_and_whitespace_and_count_code_points(spark):
    records = [
        (5, "  SHARED line\t\r\nnine char\néééééééééé\nÉÉÉÉÉÉÉÉÉÉ\nshared line\n"),
        (2, "shared line\nnine char\nshared line\néééééééééé\n우유우유우유"),
        (7, "shared line"),
        (8, "우유우유우유\nshared line\N{NO-BREAK SPACE}"),
    ]
    assert rows(dedup_lines(documents(spark, records))) == [
        (2, records[1][1], 5, 0),
        (5, "nine char\nÉÉÉÉÉÉÉÉÉÉ\n", 6, 3),
        (7, "", 1, 1),
        (8, records[3][1], 2, 0),
    ]


@LOOKUP_STRATEGIES
def test_matches_reference_with_many_shards_and_a_hot_key(
    spark, strained, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(line_dedup, "_PROBES_PER_TASK", 200)
    rng = random.Random(2)
    line_pool = (
        [f"line number {i}" for i in range(900)]
        + ["Accept all cookies"] * 400
        + ["", "a text without any id"] * 9
    )
    records = [
        (i, "\n".join(rng.choices(line_pool, k=rng.randint(1, 9)))) for i in range(400)
    ] + EDGE_CASE_DOCS
    docs = documents(spark, records)
    index = build_line_index(docs, shard_lines=40)
    assert index.shard_count > 5
    for min_documents in (2, 3):
        assert rows(
            dedup_lines(docs, index, min_documents, broadcast_bytes)
        ) == ordered(reference_dedup(records, min_documents))


@LOOKUP_STRATEGIES
def test_drop_shared_lines_modifies_only_text_column(spark, broadcast_bytes):
    docs = documents(
        spark,
        [
            (1, "a shared line"),
            (2, "own\na shared line"),
            (3, None),
            (None, "a shared line"),
        ],
    )
    deduped_df = drop_shared_lines(docs, broadcast_bytes=broadcast_bytes)
    assert rows(deduped_df.select("doc_id", "text")) == [
        (1, "a shared line"),
        (2, "own"),
        (3, None),
        (None, ""),
    ]
    assert_columns_preserved(deduped_df, docs)
