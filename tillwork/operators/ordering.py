"""Placing purchase orders: from typed requests, or automatically for low stock."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.clock import lead_hours, timestamp_literal_sql
from tillwork.model import MAX_BIGINT, INVENTORY_KEY
from tillwork.operators.sequencing import assign_ids
from tillwork.operators.skew import lookup_join, with_match_flag
from tillwork.runtime import materialise
from tillwork.sources.requests import explode_entries
from tillwork.tables import Change, Tables

ORDER_OUTCOMES = "order_outcomes"
SKIPPED_ORDER_ENTRIES = "skipped_order_entries"
LATEST_REORDER = "latest_reorder"

# Inventory at or below the threshold is low on stock and is reordered up to the target.
REORDER_THRESHOLD = 10
REORDER_TARGET = 40

# (keywords, supplier IDs): the suppliers for products whose name contains any of the keywords.
SupplierRule = tuple[Sequence[str], Sequence[int]]


def filter_pending_orders(df: DataFrame, tables: Tables) -> DataFrame:
    """Keep the rows whose order is pending. Any receipt closes an order, even a partial delivery."""
    return df.join(
        tables.supply_record.select("order_id").distinct(), "order_id", "left_anti"
    )


def with_pending_units(shelves: DataFrame, tables: Tables) -> DataFrame:
    """Add pending_units to each inventory row: units on pending orders, 0 if none, or null on bigint overflow."""
    grouped_lines = filter_pending_orders(tables.order_lines, tables).groupBy(
        INVENTORY_KEY
    )
    pending_totals = grouped_lines.agg(
        F.struct(F.try_sum("order_quantity").alias("units")).alias("pending_units")
    )
    pending_units = F.expr("IF(pending_units IS NULL, 0, pending_units.units)")
    return shelves.join(pending_totals, INVENTORY_KEY, "left").withColumn(
        "pending_units", pending_units
    )


def with_lead_times(tables: Tables) -> DataFrame:
    """Return every order with its first_supplied_at and, if that is after the order date, its lead_hours."""
    first_receipts = tables.supply_record.groupBy("order_id").agg(
        F.expr("min(supplied_at) AS first_supplied_at")
    )
    orders = tables.purchase_order.join(first_receipts, "order_id", "left")
    return orders.withColumn(
        "lead_hours", lead_hours("order_date", "first_supplied_at")
    )


def get_cheapest_offers(tables: Tables) -> DataFrame:
    """Return the lowest supply_price, its supplier_id and the offer_count for each offered barcode.
    Ties are broken by the smallest supplier_id."""
    return (
        tables.product_supplier.groupBy("barcode_number")
        .agg(
            F.expr("min(struct(supply_price, supplier_id)) AS best"),
            F.expr("count(*) AS offer_count"),
        )
        .select(
            "barcode_number", "best.supplier_id", "best.supply_price", "offer_count"
        )
    )


def place_orders(tables: Tables, requests: DataFrame) -> Change:
    """Turn typed order requests into purchase orders, logging what is refused or skipped.

    A store may order what it doesn't stock, but only what the supplier offers. A request whose
    quantities add up beyond 64 bits is refused as too_large.
    """
    stores = tables.rows_for("store", requests.select("store_id"))
    flagged_requests = with_match_flag(requests, stores, "store_id", "known_store")
    flagged_requests = with_match_flag(
        flagged_requests, tables.supplier, "supplier_id", "known_supplier"
    )
    raw_entries = explode_entries(
        flagged_requests.where("known_store AND known_supplier"), "supplier_id"
    )
    entries = materialise(
        with_match_flag(
            raw_entries,
            tables.product_supplier,
            ["supplier_id", "barcode_number"],
            "offered",
        ).selectExpr(
            "request_id",
            "line_no",
            "barcode_number",
            "quantity",
            "CASE WHEN NOT offered THEN 'not_supplied' WHEN quantity IS NULL THEN 'bad_quantity' "
            "END AS reason",
        )
    )
    request_totals = entries.groupBy("request_id").agg(
        F.expr(
            "size(collect_set(IF(reason IS NULL, barcode_number, NULL))) AS line_count"
        ),
        F.expr(
            "sum(CAST(IF(reason IS NULL, quantity, 0) AS decimal(20))) AS total_quantity"
        ),
        F.expr("count_if(reason = 'not_supplied') AS not_supplied_count"),
        F.expr("count_if(reason = 'bad_quantity') AS bad_quantity_count"),
    )
    classified_requests = flagged_requests.join(
        request_totals, "request_id", "left"
    ).selectExpr(
        "request_id",
        "requested_at",
        "store_id",
        "supplier_id",
        f"""CASE WHEN NOT known_store THEN 'unknown_store'
                 WHEN NOT known_supplier THEN 'unknown_supplier'
                 WHEN total_quantity > {MAX_BIGINT} THEN 'too_large'
                 WHEN line_count > 0 THEN 'created'
                 ELSE 'empty_order' END AS outcome""",
        *(
            f"IF(known_store AND known_supplier, try_cast(coalesce({column}, 0) AS bigint), NULL) AS {column}"
            for column in request_totals.columns[1:]
        ),
    )
    outcomes, last_id = assign_ids(
        classified_requests,
        "order_id",
        ["request_id"],
        tables.last_id("purchase_order"),
        "outcome = 'created'",
    )
    orders = outcomes.where("outcome = 'created'")
    lines = (
        entries.where("reason IS NULL")
        .join(orders.select("request_id", "order_id"), "request_id")
        .groupBy("request_id", "order_id", "barcode_number")
        .agg(F.sum("quantity").alias("order_quantity"))
        .drop("request_id")
    )
    return Change(
        append={
            "purchase_order": orders.selectExpr(
                "order_id", "store_id", "supplier_id", "requested_at AS order_date"
            ),
            "purchase_order_detail": lines,
            ORDER_OUTCOMES: outcomes,
            SKIPPED_ORDER_ENTRIES: entries.where("reason IS NOT NULL"),
        },
        last_ids={"purchase_order": last_id},
    )


def find_shelves_to_reorder(tables: Tables, threshold: int) -> DataFrame:
    """Return the key and stock_quantity of inventory rows at or below `threshold` with no pending order."""
    low_stock = tables.store_inventory.where(F.col("stock_quantity") <= threshold)
    on_order = (
        filter_pending_orders(tables.order_lines, tables)
        .select(INVENTORY_KEY)
        .distinct()
    )
    return low_stock.select(*INVENTORY_KEY, "stock_quantity").join(
        on_order, INVENTORY_KEY, "left_anti"
    )


def validate_reorder_target(threshold: int, target: int) -> None:
    """Raise `ValueError` if restocking to `target` would still leave stock low or empty."""
    if target <= max(threshold, 0):
        raise ValueError(
            f"the target {target} must be positive and above the threshold {threshold}"
        )


def reorder(tables: Tables, threshold: int, target: int, now: datetime) -> Change:
    """Reorder low-stock inventory up to `target`, with one order per store and cheapest supplier.

    Within a store, order IDs are assigned lowest stock first. `LATEST_REORDER` lists every inventory row considered.
    """
    validate_reorder_target(threshold, target)
    cheapest_suppliers = get_cheapest_offers(tables).select(
        "barcode_number", "supplier_id"
    )
    low_stock = materialise(
        lookup_join(
            find_shelves_to_reorder(tables, threshold),
            cheapest_suppliers,
            "barcode_number",
        )
    )
    orders, last_id = assign_ids(
        low_stock.where("supplier_id IS NOT NULL")
        .groupBy("store_id", "supplier_id")
        .agg(F.min("stock_quantity").alias("lowest_stock")),
        "order_id",
        ["store_id", "lowest_stock", "supplier_id"],
        tables.last_id("purchase_order"),
    )
    lines = low_stock.join(orders, ["store_id", "supplier_id"], "left").selectExpr(
        *INVENTORY_KEY,
        "stock_quantity",
        "IF(order_id IS NULL, 'no_supplier', 'ordered') AS outcome",
        "supplier_id",
        f"IF(order_id IS NULL, NULL, {target:d} - stock_quantity) AS order_quantity",
        "order_id",
    )
    return Change(
        append={
            "purchase_order": orders.selectExpr(
                "order_id",
                "store_id",
                "supplier_id",
                f"{timestamp_literal_sql(now)} AS order_date",
            ),
            "purchase_order_detail": lines.where("order_id IS NOT NULL").select(
                "order_id", "barcode_number", "order_quantity"
            ),
        },
        replace={LATEST_REORDER: lines},
        last_ids={"purchase_order": last_id},
    )


def match_suppliers_by_rule(
    products: DataFrame, rules: Sequence[SupplierRule], default: Sequence[int]
) -> DataFrame:
    """Pair each product with the suppliers of the first rule whose keywords match its name, or with `default`."""

    def to_id_array(supplier_ids: Sequence[int]):
        return F.lit(list(dict.fromkeys(supplier_ids))).cast("array<bigint>")

    def name_contains_any(keywords: Sequence[str]):
        keyword_array = F.lit(list(keywords)).cast("array<string>")
        return F.exists(
            keyword_array, lambda keyword: F.col("product_name").contains(keyword)
        )

    rule_exprs = [
        F.when(name_contains_any(keywords), to_id_array(supplier_ids))
        for keywords, supplier_ids in rules
    ]
    matched_suppliers = F.coalesce(*rule_exprs, to_id_array(default))
    return products.select(
        "barcode_number", F.explode(matched_suppliers).alias("supplier_id")
    )
