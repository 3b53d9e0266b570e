"""Test that workflows are idempotent and produce the same tables as applying requests sequentially."""

import logging
import re
from datetime import date, datetime, time, timedelta

import pytest

from tests.awkward import LAST_ORDER_ID, generate_edge_case_tables
from tests.one_by_one import MAX_BIGINT, ReferenceSimulator
from tests.support import (
    NOON,
    BASE_TABLES,
    assert_tables,
    ordered,
    get_physical_plan,
    request,
    rows,
    make_tables,
    write_export,
)
from tillwork import Change, DataSet
from tillwork.operators.checkout import REFUSED_CART_ENTRIES
from tillwork.operators.merging import IMPORTED_CUSTOMER_IDS
from tillwork.operators.ordering import SKIPPED_ORDER_ENTRIES
from tillwork.operators.receiving import DELIVERED_LINES
from tillwork.plans.upkeep.merging import merge_imported_customers
from tillwork.plans.workflows.closing import close_trading_days
from tillwork.plans.workflows.membership import register_members, register_non_members
from tillwork.plans.workflows.previews import allocate_stock, restock
from tillwork.plans.workflows.purchasing import (
    auto_reorder,
    create_purchase_orders,
    receive_orders,
)
from tillwork.plans.workflows.replaying import replay_request_log, replay_stock_requests
from tillwork.plans.workflows.selling import (
    accrue_points,
    checkout_batch,
    recompute_sale_totals,
)
from tillwork.sources.export import EXPORT_SCHEMAS
from tillwork.streaming.requests import receive_orders_stream

HALF_BIGINT_RANGE = str(2**62)

OVERFLOW_TABLES = {
    **dict.fromkeys(EXPORT_SCHEMAS, []),
    **BASE_TABLES,
    "purchase_order": [
        (order_id, 1, 1, NOON, [("a", 1), ("b", 1)][: 1 + (order_id == 4)])
        for order_id in (1, 2, 3, 4)
    ],
    "request_log": [
        request(1, "order", ("a", str(MAX_BIGINT)), ("b", "1"), supplier_id=1),
        request(2, "order", ("a", str(MAX_BIGINT)), supplier_id=1),
        request(3, "receipt", ("a", str(MAX_BIGINT)), supplier_id=1, order_id=1),
        request(4, "receipt", ("a", HALF_BIGINT_RANGE), supplier_id=1, order_id=1),
        request(5, "receipt", ("a", HALF_BIGINT_RANGE), supplier_id=1, order_id=2),
        request(6, "receipt", supplier_id=1, order_id=3),
        request(7, "receipt", ("b", str(MAX_BIGINT)), supplier_id=1, order_id=4),
        request(8, "sale", ("a", HALF_BIGINT_RANGE)),
        request(9, "sale", ("a", "12")),
    ],
}


def test_replay_matches_reference_simulator(spark, awkward, dataset, either_way):
    records = generate_edge_case_tables()
    expected = ReferenceSimulator(records).apply(records["request_log"])
    outcomes = {row[1:3] for row in expected.journal if row[2] != "too_large"}
    assert len(outcomes) == 18, "the log must provoke every ordinary outcome"
    assert any(
        receipt[1] > LAST_ORDER_ID for receipt in expected.receipts
    ), "and receive an order that it placed"

    assert rows(replay_request_log(spark, awkward, dataset=dataset)) == ordered(
        expected.journal
    )
    assert_tables(spark, dataset, expected.tables())


@pytest.mark.parametrize(
    ("job", "kind"),
    [
        (checkout_batch, "sale"),
        (create_purchase_orders, "order"),
        (receive_orders, "receipt"),
        (register_members, "member"),
        (register_non_members, "non_member"),
    ],
)
def test_workflow_matches_reference_simulator_and_is_idempotent(
    spark, awkward, dataset, job, kind
):
    records = generate_edge_case_tables()
    outcomes = rows(job(spark, awkward, dataset=dataset))
    assert rows(job(spark, awkward, dataset=dataset)) == outcomes
    assert_tables(
        spark,
        dataset,
        ReferenceSimulator(records).apply(records["request_log"], [kind]).tables(),
    )


def test_checkout_skips_rejected_lines_and_creates_no_customer_for_empty_cart(
    spark, tmp_path, dataset
):
    request_log = [
        request(
            1, "sale", ("a", "11"), ("b", "1"), ("a", "two"), phone="new", enroll="y"
        ),
        request(2, "sale", ("a", "6"), ("a", "6"), ("a", "4"), phone="new", enroll="n"),
    ]
    outcomes_df = checkout_batch(
        spark,
        write_export(tmp_path / "shop", **BASE_TABLES, request_log=request_log),
        dataset=dataset,
    )

    assert rows(outcomes_df) == [
        (1, "empty_cart", *[None] * 5),
        (2, "sold", 1, 1, 1, 250, 0),
    ]
    assert_tables(
        spark,
        dataset,
        {"sale_detail": [(1, "a", 10, 25)], "member": [], "non_member": [(1,)]},
    )
    rejected_df = (
        DataSet(spark, dataset)
        .tables[REFUSED_CART_ENTRIES]
        .select("request_id", "line_no", "outcome")
    )
    assert rows(rejected_df) == [
        (1, 1, "insufficient_stock"),
        (1, 2, "not_stocked"),
        (1, 3, "bad_quantity"),
        (2, 2, "insufficient_stock"),
    ]


def test_skipped_order_entries_and_unstocked_deliveries_are_logged(
    spark, tmp_path, dataset
):
    request_log = [
        request(
            1,
            "order",
            ("a", "2"),
            ("b", "3"),
            ("c", "1"),
            ("a", "0"),
            ("a", "5"),
            supplier_id=1,
        ),
        request(2, "receipt", supplier_id=2, order_id=1),
        request(
            3, "receipt", ("a", "x"), ("a", "1"), ("b", "9"), supplier_id=1, order_id=1
        ),
        request(4, "receipt", supplier_id=1, order_id=1),
    ]
    export = write_export(tmp_path / "shop", **BASE_TABLES, request_log=request_log)
    create_purchase_orders(spark, export, dataset=dataset)
    outcomes_df = receive_orders(spark, export, dataset=dataset)

    assert [row[1] for row in rows(outcomes_df)] == [
        "not_receivable",
        "received",
        "not_receivable",
    ]
    tables = DataSet(spark, dataset).tables
    assert rows(tables[SKIPPED_ORDER_ENTRIES].select("line_no", "reason")) == [
        (3, "not_supplied"),
        (4, "bad_quantity"),
    ]
    delivered_df = tables[DELIVERED_LINES].select(
        "barcode_number", "supplied_quantity", "not_stocked"
    )
    assert rows(delivered_df) == [("a", 7, False), ("b", 9, True)]
    assert rows(tables.store_inventory) == [(1, "a", 17, 25)]


def test_auto_reorder_logs_order_count_and_is_idempotent(
    spark, tmp_path, dataset, caplog
):
    export = write_export(tmp_path / "shop", **BASE_TABLES)
    with caplog.at_level(logging.INFO, "tillwork"):
        auto_reorder(spark, export, dataset=dataset, now=NOON)
        assert rows(auto_reorder(spark, export, dataset=dataset)) == []

    assert [msg for msg in caplog.messages if "created" in msg] == [
        f"created {n} purchase orders" for n in (1, 0)
    ]
    assert_tables(
        spark,
        dataset,
        {"purchase_order": [(1, 1, 1, NOON)], "purchase_order_detail": [(1, "a", 30)]},
    )


@pytest.mark.parametrize(("threshold", "target"), [(5, 5), (-3, 0)])
def test_auto_reorder_rejects_invalid_target(
    spark, awkward, dataset, threshold, target
):
    with pytest.raises(ValueError, match="target"):
        auto_reorder(
            spark, awkward, dataset=dataset, threshold=threshold, target=target
        )
    assert DataSet(spark, dataset).version == 0


def test_replay_stock_requests_is_idempotent(spark, awkward, dataset):
    first_run = rows(replay_stock_requests(spark, awkward, dataset=dataset))
    second_run = rows(replay_stock_requests(spark, awkward, dataset=dataset))
    assert second_run == [
        (store_id, barcode, 0, 0, 0, stock)
        for store_id, barcode, *_, stock in first_run
    ]


def test_points_are_rounded_down_per_sale_and_credited_once(spark, tmp_path, dataset):
    export = write_export(
        tmp_path / "shop",
        **BASE_TABLES,
        customer_account=[
            (1, "m", True, "name", None, False),
            (2, "n", False, None, None, True),
        ],
        sale=[
            (sale_id, 1, customer_id, NOON, 150)
            for sale_id, customer_id in enumerate([1, 1, 2, None])
        ],
        request_log=[request(1, "sale", ("a", "4"), phone="m")],
    )
    assert rows(accrue_points(spark, export, dataset=dataset)) == [(1, 0, 2, 2, 2)]
    assert rows(accrue_points(spark, export, dataset=dataset)) == [(1, 0, 2, 2, 2)]
    checkout_batch(spark, export, dataset=dataset)
    assert rows(accrue_points(spark, export, dataset=dataset)) == [(1, 3, 0, 0, 3)]


def test_recomputed_sale_totals_are_persisted(spark, awkward, dataset):
    assert (
        recompute_sale_totals(spark, awkward, dataset=dataset).where("changed").count()
        > 0
    )
    assert (
        recompute_sale_totals(spark, awkward, dataset=dataset).where("changed").count()
        == 0
    )


def test_reimporting_customers_does_not_double_count_points(spark, awkward, dataset):
    merged_rows = rows(merge_imported_customers(spark, awkward, dataset=dataset))
    assert (
        rows(merge_imported_customers(spark, awkward, dataset=dataset)) == merged_rows
    )
    id_map_df = (
        DataSet(spark, dataset)
        .tables[IMPORTED_CUSTOMER_IDS]
        .select("customer_id", "phone_number")
    )
    assert (
        rows(id_map_df)
        == [row[:2] for row in merged_rows if row[2] != "existing"]
        != []
    )


def test_overflowing_order_or_receipt_is_rejected_without_failing_batch(
    spark, tmp_path
):
    export = write_export(tmp_path, **OVERFLOW_TABLES)
    assert rows(create_purchase_orders(spark, export)) == [
        (1, "too_large", None, 2, None, 0, 0),
        (2, "created", 5, 1, MAX_BIGINT, 0, 0),
    ]
    assert [row[:3] for row in rows(receive_orders(spark, export))] == [
        (3, "too_large", None),
        (4, "received", 1),
        (5, "too_large", None),
        (6, "received", 2),
        (7, "too_large", None),
    ]
    assert rows(restock(spark, export)) == [(1, "a", 10, 2**62 + 11)]
    streamed_df = receive_orders_stream(spark, export)
    assert rows(streamed_df) == [
        (1, "a", 4, 1, 2**62, 2**62 + 10),
        (2, "a", 6, 3, 1, 2**62 + 11),
    ]


def test_replays_reject_overflowing_requests_of_every_kind(spark, tmp_path, dataset):
    export = write_export(tmp_path / "shop", **OVERFLOW_TABLES)
    expected = ReferenceSimulator(OVERFLOW_TABLES).apply(OVERFLOW_TABLES["request_log"])
    assert [row[0] for row in expected.journal if row[2] == "too_large"] == [
        1,
        3,
        5,
        7,
        8,
    ]

    assert rows(replay_request_log(spark, export, dataset=dataset)) == expected.journal
    assert_tables(spark, dataset, expected.tables())
    assert rows(replay_stock_requests(spark, export)) == [
        (1, "a", 12, 2**62 + 1, 0, 2**62 - 1)
    ]


def test_replay_logs_unstocked_delivered_lines(spark, tmp_path, dataset):
    request_log = [
        request(1, "sale", ("a", "3")),
        request(2, "receipt", supplier_id=1, order_id=4),
    ]
    replay_request_log(
        spark,
        write_export(
            tmp_path / "shop", **{**OVERFLOW_TABLES, "request_log": request_log}
        ),
        dataset=dataset,
    )
    delivered_df = (
        DataSet(spark, dataset)
        .tables[DELIVERED_LINES]
        .select("barcode_number", "not_stocked", "stock_after")
    )
    assert rows(delivered_df) == [("a", False, 8), ("b", True, None)]


def test_preview_uses_stock_remaining_after_checkout(spark, tmp_path, dataset):
    request_log = [
        request(1, "sale", ("a", "6")),
        request(2, "sale", ("a", "6"), ("a", "3")),
    ]
    checkout_batch(
        spark,
        write_export(tmp_path / "shop", **BASE_TABLES, request_log=request_log[:1]),
        dataset=dataset,
    )
    allocated_df = allocate_stock(
        spark,
        write_export(tmp_path / "inbox", request_log=request_log),
        dataset=dataset,
    )
    assert rows(allocated_df) == [
        (2, 1, "insufficient_stock", 25, 4),
        (2, 2, "admitted", 25, 1),
    ]
    assert DataSet(spark, dataset).version == 1


def test_late_arriving_sale_with_lower_id_accrues_points(spark, tmp_path, dataset):
    accounts = [(1, "m", True, "name", 0, False)]
    export = write_export(
        tmp_path / "shop",
        **BASE_TABLES,
        customer_account=accounts,
        sale=[(5, 1, 1, NOON, 100)],
    )
    accrue_points(spark, export, dataset=dataset)
    DataSet(spark, dataset).commit(
        Change(append={"sale": make_tables(spark, sale=[(3, 1, 1, NOON, 700)]).sale})
    )
    assert rows(accrue_points(spark, export, dataset=dataset)) == [(1, 1, 1, 7, 8)]


def test_close_trading_days_commits_each_day_and_resumes_after_failure(
    spark, tmp_path, dataset, monkeypatch
):
    records = generate_edge_case_tables()
    request_log = sorted(
        {record["request_id"]: record for record in records["request_log"]}.items()
    )
    requests_by_day = {
        date(2025, 7, 1): request_log[:150],
        date(2025, 7, 4): request_log[150:300],
        date(2025, 7, 5): request_log[300:],
    }
    simulator = ReferenceSimulator(records)
    expected = []
    for day, requests in requests_by_day.items():
        first_handled_id = next(
            request_id for request_id, record in requests if record["kind"] != "SALE"
        )
        for request_id, record in requests:
            offset_days = (
                9
                if record["kind"] == "SALE"
                else 0 if request_id == first_handled_id else -(request_id % 3)
            )
            record["requested_at"] = datetime.combine(
                day + timedelta(offset_days), time(12)
            )
        sales_offset, receipts_offset = len(simulator.sales), len(simulator.receipts)
        new_orders = simulator.apply(record for _, record in requests).reorder(
            datetime.combine(day, time(23, 59, 59))
        )
        for store_id in simulator.stores:
            sale_totals = [
                sale[4]
                for sale in simulator.sales[sales_offset:]
                if sale[1] == store_id
            ]
            lines = [
                line
                for receipt in simulator.receipts[receipts_offset:]
                if simulator.orders[receipt[1]][1] == store_id
                for line in receipt[4]
            ]
            order_units = [
                sum(units for _, units in order[4])
                for order in new_orders
                if order[1] == store_id
            ]
            restocked_units = sum(
                units
                for barcode, units in lines
                if (store_id, barcode) in simulator.stock
            )
            stock_value = sum(
                stock * simulator.prices[key]
                for key, stock in simulator.stock.items()
                if key[0] == store_id
            )
            metrics = (
                len(sale_totals),
                sum(sale_totals),
                restocked_units,
                stock_value,
                len(order_units),
                sum(order_units),
            )
            expected.append(
                (
                    day,
                    store_id,
                    *(metric if metric <= MAX_BIGINT else None for metric in metrics),
                )
            )

    original_commit = DataSet.commit

    def fail_on_second_commit(self, change):
        if self.version == 1:
            raise OSError("power cut")
        original_commit(self, change)

    export = write_export(tmp_path / "export", **records)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(DataSet, "commit", fail_on_second_commit)
        close_trading_days(spark, export, dataset=dataset)
    assert rows(close_trading_days(spark, export, dataset=dataset)) == ordered(expected)
    assert rows(close_trading_days(spark, export, dataset=dataset)) == ordered(expected)
    assert DataSet(spark, dataset).version == 3
    assert_tables(spark, dataset, simulator.tables())
    assert rows(close_trading_days(spark, write_export(tmp_path / "empty"))) == []


def test_close_trading_days_succeeds_when_orders_exceed_broadcast_threshold(
    spark, tmp_path, strained, monkeypatch
):
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(get_physical_plan(df)) or original_write(df)),
    )
    export = write_export(
        tmp_path / "shop",
        **{**BASE_TABLES, "store_inventory": [(1, "a", 10, 25), (1, "b", 3, 10)]},
        purchase_order=[(1, 1, 1, NOON, [("a", 5)]), (2, 1, 1, NOON, [("c", 5)])],
        supply_record=[(1, 1, 1, NOON, [("a", 5)])],
        request_log=[
            request(1, "sale", ("a", "2")),
            request(2, "order", ("b", "7"), supplier_id=1),
        ],
    )
    assert rows(close_trading_days(spark, export)) == [
        (NOON.date(), 1, 1, 50, 0, 230, 1, 32)
    ]
    # A join that reuses a union's output partitioning instead of shuffling fails for some sizes of the union's inputs.
    assert not re.search(r"Sort \[order_id.*\n.*Union", "\n".join(plans))
    assert spark.conf.get("spark.sql.unionOutputPartitioning") == "true"
