"""Test that pivot-based near-duplicate search finds the same groups as an all-pairs comparison."""

from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    assert_columns_preserved,
    reference_hamming_distance,
    generate_clustered_fingerprints,
    documents,
    prose,
    to_signed_int64,
    brute_force_components,
)
from tests.support import ordered, get_physical_plan, rows
from tillwork.llm import pivots
from tillwork.llm.buckets import plan_pigeonhole_blocks
from tillwork.llm.components import find_connected_components
from tillwork.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tillwork.llm.rows import deduplicate_by_key, pack_rows, row_key
from tillwork.runtime import materialise, create_local_df


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_counts = Counter(xxh64_intdigest(shingle, 42) for shingle in shingles)
    bit_counts = [
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))
    )


def test_hash_table_count_scales_with_row_count():
    assert [
        len(plan_pigeonhole_blocks(64, 1, 3, row_count, 32)[1])
        for row_count in (0, 10**6, 10**9, 10**11)
    ] == [4, 4, 10, 20]
    with pytest.raises(ValueError, match="distance"):
        plan_pigeonhole_blocks(64, 1, 64, 1, 32)


@pytest.mark.parametrize(
    ("max_distance", "part_rows", "cell_rows"),
    [(3, 512, 128), (3, 16, 0.001), (5, 40, 128)],
)
def test_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, max_distance, part_rows, cell_rows
):
    monkeypatch.setattr(pivots, "_CELL_ROWS", cell_rows)
    values = generate_clustered_fingerprints()
    fingerprints_df = create_local_df(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    edges = {
        frozenset(edge)
        for edge in rows(
            pivots.find_near_edges(fingerprints_df, max_distance, part_rows)
        )
    }
    expected = brute_force_components(
        values, lambda a, b: reference_hamming_distance(a, b) <= max_distance
    )
    assert brute_force_components(values, lambda a, b: {a, b} in edges) == expected


def test_dense_cluster_avoids_all_pairs_comparison_and_excludes_outliers(
    spark, strained, monkeypatch
):
    cluster = [
        sum(1 << 4 * i for i in bits)
        for n_bits in range(5)
        for bits in combinations(range(15), n_bits)
    ]
    # No cluster member has odd bits set: setting three leaves one neighbour in the cluster, and four leaves none.
    connected = cluster[-1] | 0b101010
    outlier = cluster[500] | 0b10101010 << 8
    original_links = pivots._links
    tile_row_counts = []
    monkeypatch.setattr(
        pivots,
        "_links",
        lambda tiles, bits: tile_row_counts.append(tiles.count())
        or original_links(tiles, bits),
    )
    fingerprints_df = create_local_df(
        spark,
        [(value,) for value in (*cluster, connected, outlier)],
        "fingerprint bigint",
    )
    components_df = find_connected_components(
        pivots.find_near_edges(fingerprints_df, 3, part_rows=8)
    )
    assert rows(components_df) == [
        (value, 0) for value in sorted([*cluster[1:], connected])
    ]
    assert sum(tile_row_counts) < 10 * len(
        cluster
    ), "pairing all parts would copy each row over a hundred times"


def test_chain_and_star_components_resolve_to_smallest_node(spark, strained):
    chain_edges = [(i * 7 % 23, (i + 1) * 7 % 23) for i in range(22)]
    star_edges = [(999, node) for node in range(100, 400)]
    edges_df = create_local_df(
        spark, [*chain_edges, *star_edges, *star_edges, (-5, -5)], "a bigint, b bigint"
    )
    expected = [(node, 0) for node in range(1, 23)] + [
        (node, 100) for node in [*range(101, 400), 999]
    ]
    assert rows(find_connected_components(edges_df)) == expected


def test_near_duplicate_groups_match_brute_force(spark):
    originals = [prose(seed, 400) for seed in range(12)]
    texts = [
        *originals,
        *(
            f"{text.upper()}\t{suffix}"
            for text in originals
            for suffix in ("", "x", "y z")
        ),
        "a",
        "A b",
    ]
    records = list(enumerate(texts)) + EDGE_CASE_DOCS
    doc_hashes = [(doc_id, reference_simhash(text)) for doc_id, text in records]
    roots = brute_force_components(
        {value for _, value in doc_hashes},
        lambda a, b: reference_hamming_distance(a, b) <= 3,
    )
    assert len(set(roots.values())) < len(
        roots
    ), "some copies must be near rather than exact"

    def get_component_id(value):
        return min(
            (
                doc_id
                for doc_id, other in doc_hashes
                if roots[other] == roots[value] and doc_id is not None
            ),
            default=None,
        )

    groups_df = find_near_duplicate_groups(documents(spark, records)).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert rows(groups_df) == ordered(
        (doc_id, value, get_component_id(value)) for doc_id, value in doc_hashes
    )


def test_dedup_and_join_shuffle_each_side_once(spark, strained):
    docs = materialise(documents(spark, EDGE_CASE_DOCS[:3]))
    joined_df = deduplicate_by_key(pack_rows(docs)).join(
        materialise(docs.select(row_key())), "key"
    )
    assert get_physical_plan(joined_df).count("Exchange") == 2, "one for each side"


def test_keeps_exactly_one_row_per_group(spark):
    docs = documents(
        spark,
        [*EDGE_CASE_DOCS, *((i, "the very same text") for i in range(300, 0, -1))],
    )
    deduped_df = drop_near_duplicates(docs)
    assert [row[0] for row in rows(deduped_df.select("doc_id"))] == [
        -(2**63),
        1,
        9003,
        9004,
        9004,
        9005,
        2**62,
        None,
    ]
    assert_columns_preserved(deduped_df, docs)
