"""Test that source mixing fills each target with full epochs first, samples by quality, and is deterministic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    assert_columns_preserved,
    add_conflicting_columns,
)
from tests.support import rows, settings
from tillwork.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from tillwork.runtime import create_local_df

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def make_weights_df(spark, **weights):
    return create_local_df(spark, list(weights.items()), "source string, weight double")


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = create_local_df(
        spark,
        [(1, "", source) for source in (None, "é", "b", "B", "", "b")],
        DOCS_SCHEMA,
    )
    assert dict(rows(assign_cyclic_weights(docs, (5, 2, 1)))) == {
        "": 5,
        "B": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark, either_way):
    rng = random.Random(1)
    sizes = {"small": 1000, "middle": 2500, "hot": 6000, "unweighted": 500}
    records = []
    for source, size in sizes.items():
        boundaries = [0, *sorted(rng.sample(range(1, size), size // 20)), size]
        records += [
            (len(records) + i, "w " * (end - start), source)
            for i, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    docs = create_local_df(spark, records, DOCS_SCHEMA)
    weights_df = make_weights_df(spark, small=5.0, middle=2.0, hot=1.0, absent=9.0)
    plan_rows = plan_mix(docs, weights_df, share=1.5).collect()

    # With a 15,000-word budget, "small" hits its cap immediately and "middle" does after the excess is redistributed.
    targets = {"small": 2000, "middle": 5000, "hot": 8000, "unweighted": 0}
    assert {row.source: (row.source_size, row.target) for row in plan_rows} == {
        s: (sizes[s], targets[s]) for s in sizes
    }
    for source, expected_copies in {
        "small": {2},
        "middle": {2},
        "hot": {1, 2},
        "unweighted": {0},
    }.items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert {row.copies for row in source_rows} == expected_copies
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert sorted(
            plan_mix(docs.repartition(5), weights_df, share=1.5).collect()
        ) == sorted(plan_rows)


def test_sampling_probability_is_weighted_by_quality(spark):
    docs = create_local_df(spark, [(i, "w", "only") for i in range(6000)], DOCS_SCHEMA)
    quality = F.expr("element_at(array(3, 1, NULL), int(doc_id % 3) + 1)")
    sampled_rows = (
        plan_mix(docs, make_weights_df(spark, only=1.0), share=0.1, quality=quality)
        .where("copies > 0")
        .collect()
    )
    counts = Counter(row.doc_id % 3 for row in sampled_rows)
    assert (
        counts.total() == 600 and counts[2] == 0 and 2.2 < counts[0] / counts[1] < 3.5
    )


def test_mixed_corpus_matches_plan_for_edge_case_rows(spark):
    records = [(*doc, [None, "a"][i % 2]) for i, doc in enumerate(EDGE_CASE_DOCS)] * 2
    docs = add_conflicting_columns(create_local_df(spark, records, DOCS_SCHEMA))
    plan_df = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)), share=1.5)
    plan_rows = plan_df.collect()
    assert Counter((row.doc_id, row.size) for row in plan_rows) == Counter(
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in records
    )
    mixed_df = apply_mix(docs, plan_df)
    assert_columns_preserved(mixed_df.drop("epoch"), docs)
    mixed_rows = rows(mixed_df.select("doc_id", "source", F.length("text"), "epoch"))
    assert (
        len(set(mixed_rows)) == len(mixed_rows) == sum(row.copies for row in plan_rows)
    )


def test_rejects_negative_share(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(
            create_local_df(spark, [], DOCS_SCHEMA), make_weights_df(spark), share=-1
        )
