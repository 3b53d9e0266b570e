"""Test that skew-handling operators match reference implementations and spread hot keys across tasks."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_reference_sql,
    ordered,
    rows,
    settings,
    write_export,
)
from tillwork.operators.sequencing import assign_ids, running_total
from tillwork.operators.skew import (
    SLICE_COLUMN,
    hot_keys,
    lookup_join,
    split_hot_groups,
)
from tillwork.operators.stock import settle_movements
from tillwork.plans.analytics.planning import stock_transfers
from tillwork.runtime import create_local_df

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

MOVEMENTS_SCHEMA = "store_id bigint, barcode_number string, request_id bigint, line_no bigint, stock_quantity bigint, units bigint"


@pytest.fixture
def uneven(spark):
    """Return 900 skewed rows: a third with key 0, a third with a null key and the rest with unique keys."""
    return create_local_df(
        spark, [([0, None, i][i % 3], i) for i in range(900)], "key bigint, no bigint"
    )


def test_only_keys_exceeding_average_task_size_are_hot(uneven, strained):
    key_hashes = dict(rows(uneven.selectExpr("key", "xxhash64(key)")))
    assert hot_keys(uneven, ["key"]) == {key_hashes[0]: 3, key_hashes[None]: 3}
    assert hot_keys(uneven.selectExpr("no % 50 AS key"), ["key"]) == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join(spark, uneven, either_way, how):
    lookup_df = create_local_df(
        spark, [(0, "hot"), (2, "cold"), (-1, "unused")], "key bigint, label string"
    )
    assert rows(lookup_join(uneven, lookup_df, "key", how)) == rows(
        uneven.join(lookup_df, "key", how)
    )


def test_lookup_join_spreads_hot_keys_across_partitions(spark, uneven, strained):
    lookup_df = create_local_df(spark, [(0, "hot")], "key bigint, label string")
    with settings(spark, NO_COALESCE_CONF):
        partition_counts_df = (
            lookup_join(uneven, lookup_df, "key")
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert max(count for _, count in rows(partition_counts_df)) < 170


def test_hot_group_slices_are_small_and_preserve_sort_order(uneven, strained):
    regular_df, hot_df = split_hot_groups(uneven.dropna(), ["key"], [F.desc("no")])
    slice_ids = [
        slice_id for _, slice_id in rows(hot_df.select(-F.col("no"), SLICE_COLUMN))
    ]
    assert regular_df.count() == len(slice_ids) == 300
    assert slice_ids == sorted(slice_ids) and max(Counter(slice_ids).values()) < 60


def test_running_total_splits_hot_group_across_partitions(uneven, strained):
    totals_df = running_total(
        uneven.dropna(), "total", "no", ["key"], ["no"]
    ).selectExpr("*", "spark_partition_id()")
    assert (
        max(
            Counter(
                partition_id for key, *_, partition_id in rows(totals_df) if key == 0
            ).values()
        )
        < 60
    )


def test_running_total_accumulates_across_slices(uneven, either_way):
    totals_df = running_total(uneven.dropna(), "total", "no", ["key"], ["no"])
    hot_values = range(0, 900, 3)
    expected = [
        (0, i, total) for i, total in zip(hot_values, accumulate(hot_values))
    ] + [(i, i, i) for i in range(2, 900, 3)]
    assert rows(totals_df) == ordered(expected)


@pytest.mark.parametrize("partitions", [1, 13])
def test_assigned_ids_are_consecutive_regardless_of_partitioning(
    spark, uneven, partitions
):
    with settings(spark, NO_COALESCE_CONF):
        numbered_df, last_id = assign_ids(
            uneven.repartition(partitions), "id", [F.desc("no")], 2**60, "key >= 0"
        )
    eligible_values = [i for i in reversed(range(900)) if i % 3 != 1]
    expected_ids = {i: 2**60 + rank for rank, i in enumerate(eligible_values, start=1)}
    assert rows(numbered_df.select("no", "id")) == [
        (i, expected_ids.get(i)) for i in range(900)
    ]
    assert last_id == 2**60 + 600


@pytest.mark.parametrize(
    ("stock", "choices"),
    [
        pytest.param(10**6, [-1, -2, -(2**63 - 1)], id="plenty"),
        pytest.param(700, [-1, -5, -40, -200], id="runs out"),
        pytest.param(301, [-2], id="one left for good"),
        pytest.param(0, [-1, -2, -3, -7, 9], id="always short"),
        pytest.param(5, [-3, -4, 7], id="balanced"),
        pytest.param(0, [-1, -150, 12, 12], id="saving up"),
    ],
)
def test_settle_movements_matches_sequential_processing(
    spark, strained, stock, choices
):
    rng = random.Random(stock)
    inventory_keys = [(1, "hot")] * 40 + [(store, "cold") for store in range(10)]
    movements = [
        (*rng.choice(inventory_keys), i // 3, i % 3, stock, rng.choice(choices))
        for i in range(600)
    ]
    balances = dict.fromkeys(inventory_keys, stock)
    expected = []
    for movement in movements:
        is_accepted = balances[movement[:2]] + movement[-1] >= 0
        balances[movement[:2]] += movement[-1] * is_accepted
        expected.append((*movement, is_accepted, balances[movement[:2]]))

    rng.shuffle(movements)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert rows(
            settle_movements(create_local_df(spark, movements, MOVEMENTS_SCHEMA))
        ) == ordered(expected)


def test_stock_transfers_match_reference_sql_when_skewed_by_city(
    spark, tmp_path, strained
):
    rng = random.Random(4)
    export = write_export(
        tmp_path,
        store=[
            (store_id, "state", "capital" if store_id % 5 else "town", *["x"] * 4)
            for store_id in range(150)
        ],
        store_inventory=[
            (store_id, "a", rng.choice([0, 3, 10, 11, 40, 41, 47, 150]), 1)
            for store_id in range(150)
        ]
        + [(store_id, "b", rng.choice([0, 5, 44]), 1) for store_id in range(30)],
    )
    transfers = stock_transfers(spark, export).toArrow()
    assert transfers.num_rows > 50
    assert_matches_reference_sql(stock_transfers, export, transfers)
