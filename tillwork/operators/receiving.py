"""Booking deliveries against pending purchase orders."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.clock import timestamp_literal
from tillwork.model import INVENTORY_KEY
from tillwork.operators.ordering import filter_pending_orders
from tillwork.operators.sequencing import assign_ids
from tillwork.operators.settlement import IS_DELIVERY, settle_requests
from tillwork.operators.skew import lookup_join, with_match_flag
from tillwork.runtime import materialise
from tillwork.sources.requests import explode_entries
from tillwork.tables import Change, Tables

RECEIPT_OUTCOMES = "receipt_outcomes"
DELIVERED_LINES = "delivered_lines"

_RECEIPT_JOIN_KEY = ["order_id", "supplier_id"]


def get_requested_order_lines(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return the stored lines of pending orders that match a request on order_id and supplier_id.

    An order without lines yields one row with a null barcode. This is the only history a batch needs.
    """
    order_ids = requests.select("order_id")
    received_order_ids = (
        tables.rows_for("supply_record", order_ids).select("order_id").distinct()
    )
    return materialise(
        tables.rows_for("purchase_order", order_ids)
        .join(
            requests.select(_RECEIPT_JOIN_KEY).distinct(),
            _RECEIPT_JOIN_KEY,
            "left_semi",
        )
        .join(received_order_ids, "order_id", "left_anti")
        .join(tables.rows_for("purchase_order_detail", order_ids), "order_id", "left")
        .drop("order_date")
    )


def delivery_steps(
    tables: Tables, claimed: DataFrame, requests: DataFrame
) -> DataFrame:
    """Convert each order line in `claimed` to a settlement step of the first request for its order.

    `claimed` is the output of `get_requested_order_lines`. The quantity comes from the request's first
    entry for the barcode, falling back to the ordered quantity if there is no such entry or its
    quantity is invalid.
    """
    first_requests = requests.groupBy(_RECEIPT_JOIN_KEY).agg(
        F.min("request_id").alias("request_id")
    )
    reported_quantities = (
        explode_entries(requests)
        .groupBy("request_id", "barcode_number")
        .agg(F.min_by("quantity", "line_no").alias("quantity"))
    )
    lines = (
        claimed.where("barcode_number IS NOT NULL")
        .join(first_requests, _RECEIPT_JOIN_KEY)
        .join(reported_quantities, ["request_id", "barcode_number"], "left")
        .withColumn("quantity", F.coalesce("quantity", "order_quantity"))
    )
    return _to_delivery_steps(
        lines, tables.rows_for("store_inventory", claimed.select(INVENTORY_KEY))
    )


def book_receipts(
    tables: Tables, claimed: DataFrame, requests: DataFrame, settled: DataFrame
) -> Change:
    """Append the receipts and their lines, and log every request's outcome.

    `DELIVERED_LINES` logs every line with the resulting stock level, and flags products that aren't stocked.
    """
    steps = settled.where(IS_DELIVERY)
    request_totals = steps.groupBy("request_id").agg(
        F.expr("count(*) AS line_count"),
        F.expr("sum(quantity) AS supplied_units"),
        F.expr("sum(IF(accepted, quantity, 0)) AS restocked_units"),
    )
    flagged_requests = with_match_flag(
        requests, tables.supplier, "supplier_id", "known_supplier"
    )
    flagged_requests = with_match_flag(
        flagged_requests,
        claimed.where("barcode_number IS NULL"),
        _RECEIPT_JOIN_KEY,
        "no_lines",
    )
    classified_requests = flagged_requests.join(
        request_totals, "request_id", "left"
    ).selectExpr(
        "request_id",
        "requested_at",
        *_RECEIPT_JOIN_KEY,
        """CASE WHEN NOT known_supplier THEN 'unknown_supplier'
                WHEN no_lines THEN 'no_lines'
                WHEN too_large THEN 'too_large'
                WHEN line_count > 0 THEN 'received'
                ELSE 'not_receivable' END AS outcome""",
        *request_totals.columns[1:],
    )
    outcomes, last_id = assign_ids(
        classified_requests,
        "receipt_id",
        ["request_id"],
        tables.last_id("supply_record"),
        "outcome = 'received'",
    )
    receipts = outcomes.where("outcome = 'received'").withColumnRenamed(
        "requested_at", "supplied_at"
    )
    lines = steps.join(receipts, "request_id").selectExpr(
        "receipt_id",
        "request_id",
        "order_id",
        *INVENTORY_KEY,
        "quantity AS supplied_quantity",
        "fault IS NOT NULL AS not_stocked",
        "stock_after",
    )
    records = {"supply_record": receipts, "supply_record_detail": lines}
    logs = {RECEIPT_OUTCOMES: outcomes, DELIVERED_LINES: lines}
    return Change(append=records | logs, last_ids={"supply_record": last_id})


def receive(tables: Tables, requests: DataFrame) -> Change:
    """Record a batch of deliveries and update inventory in a single change."""
    order_lines = get_requested_order_lines(tables, requests)
    settlement = settle_requests(requests, partial(delivery_steps, tables, order_lines))
    return book_receipts(tables, order_lines, *settlement) | settlement.stock_change


def receive_all_pending(tables: Tables, now: datetime) -> Change:
    """Fully receive every pending order that has lines, in order_id order, skipping any that are too large."""
    lines = materialise(filter_pending_orders(tables.order_lines, tables))
    requests = lines.selectExpr(
        "order_id AS request_id", *INVENTORY_KEY, "order_quantity AS quantity"
    )
    settlement = settle_requests(
        requests, partial(_to_delivery_steps, shelves=tables.store_inventory)
    )
    delivered_lines = settlement.steps.selectExpr(
        "request_id AS order_id", "barcode_number", "quantity AS supplied_quantity"
    )
    orders = (
        lines.select(_RECEIPT_JOIN_KEY)
        .distinct()
        .join(delivered_lines, "order_id", "left_semi")
    )
    receipts, last_id = assign_ids(
        orders, "receipt_id", ["order_id"], tables.last_id("supply_record")
    )
    return settlement.stock_change | Change(
        append={
            "supply_record": receipts.withColumn("supplied_at", timestamp_literal(now)),
            "supply_record_detail": delivered_lines.join(receipts, "order_id"),
        },
        last_ids={"supply_record": last_id},
    )


def _to_delivery_steps(lines: DataFrame, shelves: DataFrame) -> DataFrame:
    return lookup_join(lines, shelves, INVENTORY_KEY).selectExpr(
        "request_id",
        "0L AS line_no",
        *INVENTORY_KEY,
        "stock_quantity",
        "selling_price",
        "quantity",
        "IF(stock_quantity IS NULL, 'not_stocked', NULL) AS fault",
    )
