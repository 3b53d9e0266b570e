"""Test weighted SimHash fingerprints and block-based near-pair search against brute-force references."""

import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    assert_native_plan,
    reference_hamming_distance,
    generate_clustered_fingerprints,
    documents,
    prose,
    to_signed_int64,
)
from tests.support import ordered, rows
from tillwork.llm import fingerprints
from tillwork.llm.fingerprints import (
    fingerprint_to_hex,
    count_neighbours,
    fingerprint_texts,
    hamming_similarity,
    find_near_pairs,
)
from tillwork.runtime import materialise, create_local_df

FINGERPRINT_SCHEMA = "doc_id bigint, fingerprint bigint"


def reference_fingerprint(text):
    terms = set(re.findall(r"[^\W_]+", (text or "").lower()))
    weighted_hashes = [
        (xxh64_intdigest(term.encode(), 42), min(len(term), 12)) for term in terms
    ]
    bit_scores = [
        sum(
            weight if value >> bit & 1 else -weight for value, weight in weighted_hashes
        )
        for bit in range(64)
    ]
    return to_signed_int64(sum(1 << bit for bit in range(64) if bit_scores[bit] > 0))


def test_fingerprints_match_reference(spark):
    records = [
        (1, "ab cd"),
        (2, "CD, cd... AB!"),
        (3, "?!"),
        (4, prose(1, 500)),
        *EDGE_CASE_DOCS,
    ]
    fingerprints_df = fingerprint_texts(documents(spark, records))
    assert rows(fingerprints_df) == ordered(
        (doc_id, reference_fingerprint(text)) for doc_id, text in set(records)
    )
    assert_native_plan(fingerprints_df)


def test_similarity_decreases_with_edit_size(spark):
    words = [f"term{i}" for i in range(1000)]
    texts = [" ".join(words[shift : shift + 400]) for shift in (0, 0, 4, 200, 600)]
    fingerprints_df = fingerprint_texts(
        documents(spark, list(enumerate(texts))), keep=["doc_id", "weight"]
    )
    original = F.lit(reference_fingerprint(texts[0]))
    similarities = [
        row[1]
        for row in rows(
            fingerprints_df.select(
                "doc_id", hamming_similarity(F.col("fingerprint"), original)
            )
        )
    ]
    assert (
        similarities[0] == similarities[1] == 1
        and similarities[2] > 0.9 > similarities[3] > similarities[4]
    )
    assert rows(spark.range(-1, 1).select(fingerprint_to_hex("id"))) == [
        ("0" * 16,),
        ("f" * 16,),
    ]


@pytest.mark.parametrize(
    ("radius", "part_rows", "bucket_rows"), [(0, 512, 32), (3, 16, 0.001), (5, 40, 32)]
)
def test_every_near_pair_is_found_once(
    spark, monkeypatch, radius, part_rows, bucket_rows
):
    monkeypatch.setattr(fingerprints, "_BUCKET_ROWS", bucket_rows)
    values = generate_clustered_fingerprints()
    pairs_df = find_near_pairs(
        create_local_df(spark, list(enumerate(values * 2)), FINGERPRINT_SCHEMA),
        radius,
        part_rows,
    )
    assert rows(pairs_df) == [
        (a, b, distance)
        for a, b in combinations(values, 2)
        if (distance := reference_hamming_distance(a, b)) <= radius
    ]


def test_counts_neighbours_with_large_duplicate_groups(spark, strained, monkeypatch):
    monkeypatch.setattr(
        fingerprints,
        "materialise",
        lambda df: assert_native_plan(df) or materialise(df),
    )
    records = list(enumerate(generate_clustered_fingerprints() + [1] * 300))
    neighbours = {
        doc_id: [
            other_id
            for other_id, other_fp in records
            if reference_hamming_distance(fp, other_fp) <= 3
        ]
        for doc_id, fp in records
    }
    expected = [
        (doc_id, fp, len(neighbours[doc_id]) - 1, min(neighbours[doc_id]))
        for doc_id, fp in records
    ] + [(None, None, None, None)]
    assert (
        rows(
            count_neighbours(
                create_local_df(spark, [*records, (None, None)], FINGERPRINT_SCHEMA),
                part_rows=30,
            )
        )
        == expected
    )
