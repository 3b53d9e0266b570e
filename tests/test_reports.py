"""Test report parameters and physical query plans."""

import re

import pytest

from tests.awkward import LARGE_ID_BASE
from tests.support import collect_in_order, rows, settings, make_tables
from tillwork.errors import MissingTablesError
from tillwork.jobs import all_jobs
from tillwork.plans.analytics.best_sellers import top_products_by_store
from tillwork.plans.analytics.stores import stores_where_b_outsells_a
from tillwork.plans.baskets.companions import bought_together
from tillwork.plans.reports.catalog import (
    assign_suppliers,
    product_by_barcode,
    products_by_supplier,
)
from tillwork.plans.reports.inventory import (
    inventory_by_store,
    inventory_report,
    low_stock,
)
from tillwork.plans.reports.purchasing import pending_orders, purchase_order_lines
from tillwork.plans.reports.sales import purchase_history, sale_line_report
from tillwork.plans.upkeep.loading import copy_to_catalog, table_row_counts

READ_ONLY_JOBS = [
    job
    for job in all_jobs().values()
    if re.search(r"\.(reports|analytics)\.", job.__module__)
]


def capture_explain_output(df, capsys, mode="simple"):
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("report", "column", "value", "counter"),
    [
        (sale_line_report, "sale_id", LARGE_ID_BASE + 30, "line_no"),
        (inventory_by_store, "store_id", 2, "line_no"),
        (purchase_order_lines, "order_id", LARGE_ID_BASE + 1, "line_no"),
        (products_by_supplier, "supplier_id", 2, "line_no"),
        (purchase_history, "customer_id", 0, "history_no"),
        (pending_orders, "supplier_id", 1, "queue_no"),
    ],
)
def test_report_pushes_down_id_filter(
    spark, awkward, capsys, report, column, value, counter
):
    result_df = report(spark, awkward, **{column: value})
    assert (
        collect_in_order(result_df)
        == collect_in_order(
            report(spark, awkward).where(f"{column} = {value}").orderBy(counter)
        )
        != []
    )
    assert f"EqualTo({column},{value})" in capture_explain_output(
        result_df, capsys, "formatted"
    )
    if report is pending_orders:
        with pytest.raises(ValueError, match="no supplier 404"):
            report(spark, awkward, **{column: 404})
    else:
        assert rows(report(spark, awkward, **{column: 404})) == []


def test_barcode_lookup_compares_as_string(spark, awkward):
    assert [
        row[0]
        for row in rows(product_by_barcode(spark, awkward, barcode=" 012345678\n"))
    ] == ["012345678"]


def test_low_stock_accepts_any_integer_threshold(spark, awkward):
    assert rows(low_stock(spark, awkward, threshold=-1)) == []
    assert {row[-1] for row in rows(low_stock(spark, awkward, threshold=3))} == {0, 3}


def test_inventory_report_is_sorted_by_store_and_name(spark, awkward):
    sort_keys = [
        (row[0], row[3]) for row in collect_in_order(inventory_report(spark, awkward))
    ]
    assert sort_keys == sorted(sort_keys)


def test_blank_search_text_defaults_to_milk(spark, awkward):
    assert (
        collect_in_order(bought_together(spark, awkward, text=" "))
        == collect_in_order(bought_together(spark, awkward))
        != []
    )


def test_b_outsells_a_includes_b_only_stores_and_excludes_ties(spark):
    units = {(1, "a"): 2, (1, "b"): 3, (2, "a"): 2, (2, "b"): 2, (3, "b"): 1}
    tables = make_tables(
        spark,
        product=[(code, code, None, None, 1) for code in "ab"],
        sale=[(store, store, None, None, 0) for store in range(1, 5)],
        sale_detail=[(*line_key, quantity, 0) for line_key, quantity in units.items()],
    )
    counts_df = stores_where_b_outsells_a(spark, tables, pairs=[("a", "B"), ("x", "y")])
    assert rows(counts_df) == [("a", "B", 2), ("x", "y", 0)]


def test_only_first_matching_supplier_rule_applies(spark):
    tables = make_tables(
        spark,
        product=[
            (name, name, None, None, 1) for name in ("tea cup", "cup", "Tea", "50%")
        ],
    )
    assigned_df = assign_suppliers(
        spark, tables, rules=[(["tea", "_"], [1]), (["cup", "%"], [2, 3])], default=[9]
    )
    assert rows(assigned_df) == [
        ("50%", 2),
        ("50%", 3),
        ("Tea", 9),
        ("cup", 2),
        ("cup", 3),
        ("tea cup", 1),
    ]


@pytest.mark.parametrize("job", READ_ONLY_JOBS)
def test_plan_has_no_cross_join_forced_broadcast_python_udf_or_single_partition_sort(
    spark, awkward, capsys, job
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = capture_explain_output(job(spark, awkward), capsys)
    assert not re.search(
        r"Cartesian|Broadcast|BatchEvalPython|Sort .*\n.*Exchange SinglePartition", plan
    )


def test_top_products_uses_column_pruning_and_window_group_limit(
    spark, awkward, capsys
):
    plan = capture_explain_output(
        top_products_by_store(spark, awkward), capsys, "formatted"
    )
    assert (
        "ReadSchema: struct<sale_id:bigint,store_id:bigint>" in plan
        and "WindowGroupLimit" in plan
    )


def test_bucketed_catalog_tables_join_on_sale_id_without_shuffle(
    spark, awkward, tmp_path, capsys, strained
):
    spark.sql(f"CREATE DATABASE analytics LOCATION '{tmp_path}'")
    with pytest.raises(MissingTablesError):
        top_products_by_store(spark, "catalog:analytics")
    assert rows(copy_to_catalog(spark, awkward, database="analytics")) == rows(
        table_row_counts(spark, awkward)
    )

    unbucketed_df, bucketed_df = (
        top_products_by_store(spark, source)
        for source in (awkward, "catalog:analytics")
    )
    assert "hashpartitioning(sale_id" in capture_explain_output(unbucketed_df, capsys)
    assert "hashpartitioning(sale_id" not in capture_explain_output(bucketed_df, capsys)
    assert collect_in_order(bucketed_df) == collect_in_order(unbucketed_df)
