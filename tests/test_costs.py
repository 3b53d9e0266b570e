"""Test that job cost scales with batch size and that hot key detection never recomputes a join."""

import re
from pathlib import Path

import pyarrow.dataset
import pytest

from tests.support import (
    NOON,
    BASE_TABLES,
    assert_tables,
    get_physical_plan,
    request,
    rows,
    settings,
    write_export,
)
from tillwork import DataSet, open_tables, runtime
from tillwork.operators import skew
from tillwork.operators.frames import prune_history, narrowed
from tillwork.operators.stock import settle_movements, settle_uncontested
from tillwork.plans.analytics.planning import reorder_points
from tillwork.plans.analytics.takings import regional_sales_rollup
from tillwork.plans.reports.purchasing import pending_orders, purchase_order_status
from tillwork.plans.workflows.membership import register_members
from tillwork.plans.workflows.purchasing import auto_reorder, receive_orders
from tillwork.plans.workflows.selling import checkout_batch
from tillwork.streaming.requests import low_stock_alert_stream

HISTORY_SIZE = 60_000

# With these settings a batch is small enough to broadcast, while a history scan spans several tasks.
MANY_TASKS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "20k",
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.maxMetadataStringLength": "5000",
}


@pytest.fixture(scope="module")
def long_history(tmp_path_factory):
    """Write an export with large history tables and a request log with one request of each type."""
    ids = range(HISTORY_SIZE)
    return write_export(
        tmp_path_factory.mktemp("history"),
        **{**BASE_TABLES, "store_inventory": [(1, f"{i}", 20, 100) for i in ids]},
        customer_account=[
            (i, f"p{i}", i % 2 == 0, f"name {i}", 0, i % 2 == 1) for i in ids
        ],
        purchase_order=[(i, 1, 1, NOON, [(f"{i}", 5)]) for i in ids],
        supply_record=[(i, i, 1, NOON, [(f"{i}", 5)]) for i in ids[1:]],
        request_log=[
            request(1, "sale", ("7", "15"), phone="p2"),
            request(2, "receipt", supplier_id=1, order_id=0),
            request(3, "member", phone="p3"),
        ],
    )


def find_scan_consumers(plan, scan_pattern):
    """Yield the nearest join or exchange ancestor of each plan line that matches `scan_pattern`."""
    ancestors = []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = [node for node in ancestors if node[0] < depth]
        if re.search(scan_pattern, line):
            yield ancestors[-1][1]
        elif re.match(r"\w*(Join|Exchange)", line[depth:]):
            ancestors.append((depth, line[depth:]))


def test_single_request_does_not_shuffle_or_rewrite_history(
    spark, long_history, dataset, monkeypatch
):
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(get_physical_plan(df)) or original_write(df)),
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "20k",
            "spark.sql.maxMetadataStringLength": "5000",
        },
    ):
        for job in (
            low_stock_alert_stream,
            checkout_batch,
            receive_orders,
            register_members,
        ):
            job(spark, long_history, dataset=dataset)
    for table in (
        "store_inventory",
        "customer_account",
        "purchase_order",
        "supply_record",
    ):
        consumers = [
            node
            for plan in plans
            for node in find_scan_consumers(plan, f"FileScan.*/{table}.parquet")
        ]
        assert consumers and all(
            re.match("BroadcastHashJoin .* LeftSemi", node) for node in consumers
        ), table
    row_counts = {
        table.name: pyarrow.dataset.dataset(table).count_rows()
        for table in Path(dataset).glob("[!_]*")
    }
    assert (
        row_counts.keys() > {"store_inventory", "member", "non_member", "watched_stock"}
        and max(row_counts.values()) == 2
    )

    tables = DataSet(spark, dataset).tables
    assert rows(tables.store_inventory.where("stock_quantity <> 20")) == [
        (1, "0", 25, 100),
        (1, "7", 5, 100),
    ]
    assert rows(tables.accounts.where("customer_id IN (2, 3)")) == [
        (2, "p2", True, "name 2", 15, False),
        (3, "p3", True, "", 0, False),
    ]


def test_receive_orders_pushes_down_order_id_range(
    spark, long_history, dataset, monkeypatch
):
    expected = rows(receive_orders(spark, long_history))
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(get_physical_plan(df)) or original_write(df)),
    )
    with settings(spark, MANY_TASKS_CONF):
        assert rows(receive_orders(spark, long_history, dataset=dataset)) == expected
    for table in ("purchase_order", "supply_record"):
        pushed_filters = re.findall(
            rf"FileScan.*/{table}.parquet.*PushedFilters: \[(.*?)\]", "\n".join(plans)
        )
        assert pushed_filters and all(
            "LessThanOrEqual(order_id,0)" in filters for filters in pushed_filters
        ), table
    assert rows(
        DataSet(spark, dataset).tables.store_inventory.where("stock_quantity <> 20")
    ) == [(1, "0", 25, 100)]


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [None],
        [7, 7],
        [3, None, 59_998, 59_999, HISTORY_SIZE],
        [-(2**63), 5, 900, 2**63 - 1],
    ],
)
def test_range_pruning_keeps_all_matching_rows(spark, long_history, ids):
    keys_df = runtime.create_local_df(
        spark, [(order_id,) for order_id in ids], "order_id bigint"
    )
    with settings(spark, MANY_TASKS_CONF):
        actual = rows(
            narrowed(open_tables(spark, long_history).purchase_order, keys_df).select(
                "order_id"
            )
        )
    assert actual == [
        (order_id,) for order_id in sorted(set(ids) & set(range(HISTORY_SIZE)))
    ]


def test_only_contested_movements_are_settled_sequentially_without_python_udfs(spark):
    units_by_barcode = {
        "plenty": [-1, -9],
        "hopeless": [-11, -4, -(2**63 - 1), 5, -11],
        "contested": [-6, -6, -4],
    }
    movements_df = runtime.create_local_df(
        spark,
        [
            (1, barcode, i, 1, 10, units)
            for barcode, deltas in units_by_barcode.items()
            for i, units in enumerate(deltas)
        ],
        "store_id long, barcode_number string, request_id long, line_no long, stock_quantity long, units long",
    )
    contested_df = settle_uncontested(
        movements_df, ["barcode_number"], "stock_quantity"
    ).where("contested")
    assert rows(contested_df.select("barcode_number", "request_id")) == [
        ("contested", 1),
        ("contested", 2),
    ]
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(settle_movements(movements_df))
    )


@pytest.mark.parametrize(
    "job", [purchase_order_status, pending_orders, regional_sales_rollup]
)
def test_hot_key_detection_scans_only_stored_rows(
    spark, awkward, strained, monkeypatch, job
):
    plans, original_hot_keys = [], skew.hot_keys
    monkeypatch.setattr(
        skew,
        "hot_keys",
        lambda df, key: plans.append(get_physical_plan(df))
        or original_hot_keys(df, key),
    )
    job(spark, awkward)
    assert len(plans) <= 1 and not any(
        re.search("Join|Exchange", plan) for plan in plans
    )


def test_recent_demand_and_sparse_keys_are_pushed_down_as_range_filters(
    spark, awkward, strained
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        plan = get_physical_plan(reorder_points(spark, awkward))
        assert (
            "GreaterThanOrEqual(sale_date" in plan
            and "GreaterThanOrEqual(sale_id" in plan
        )

        batch_df = runtime.create_local_df(
            spark, [(3,), (9000,), (9001,), (9002,)], "sale_id bigint"
        )
        plan = get_physical_plan(
            prune_history(open_tables(spark, awkward).sale, batch_df, "sale_id")
        )
        assert (
            "LessThanOrEqual(sale_id,3)" in plan
            and "GreaterThanOrEqual(sale_id,9000)" in plan
        )


def test_committing_job_cleans_up_scratch_tables(spark, tmp_path, dataset):
    scratch_dir = Path(
        runtime.new_scratch_path(spark, "step").removeprefix("file:")
    ).parent
    paths_before = set(scratch_dir.glob("*"))
    auto_reorder(spark, write_export(tmp_path / "shop", **BASE_TABLES), dataset=dataset)
    assert set(scratch_dir.glob("*")) == paths_before
    assert_tables(spark, dataset, {"purchase_order_detail": [(1, "a", 30)]})
