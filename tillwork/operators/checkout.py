"""Batch checkout. The result is the same as processing the carts sequentially."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.retail import line_amount, points_for_sale
from tillwork.model import INVENTORY_KEY
from tillwork.operators.accounts import VISIT_COLUMNS, resolve_accounts, update_accounts
from tillwork.operators.sequencing import IdAssignment, assign_ids
from tillwork.operators.settlement import IS_DELIVERY, settle_requests
from tillwork.operators.skew import lookup_join, with_match_flag
from tillwork.runtime import run_concurrently
from tillwork.sources.requests import explode_entries
from tillwork.tables import Change, Tables

CART_OUTCOMES = "cart_outcomes"
REFUSED_CART_ENTRIES = "refused_cart_entries"


def cart_steps(tables: Tables, carts: DataFrame) -> DataFrame:
    """Convert each cart entry to a settlement step.

    `fault` is the first that applies of unknown_store, not_stocked and bad_quantity.
    """
    inventory = tables.rows_for(
        "store_inventory", explode_entries(carts, "store_id").select(INVENTORY_KEY)
    )
    return lookup_join(
        explode_entries(_flag_known_stores(tables, carts), "store_id", "known_store"),
        inventory,
        INVENTORY_KEY,
    ).selectExpr(
        "request_id",
        "line_no",
        *INVENTORY_KEY,
        "stock_quantity",
        "IF(known_store, selling_price, NULL) AS selling_price",
        "quantity",
        """CASE WHEN NOT known_store THEN 'unknown_store'
                WHEN stock_quantity IS NULL THEN 'not_stocked'
                WHEN quantity IS NULL THEN 'bad_quantity' END AS fault""",
    )


def get_cart_entry_outcomes(settled_steps: DataFrame) -> DataFrame:
    """Return the settled cart entries with their outcome: the fault if any, else admitted or insufficient_stock."""
    return settled_steps.where(f"NOT {IS_DELIVERY}").selectExpr(
        "request_id",
        "line_no",
        *INVENTORY_KEY,
        "quantity",
        "selling_price AS unit_price",
        "coalesce(fault, IF(accepted, 'admitted', 'insufficient_stock')) AS outcome",
        "stock_after",
    )


def filter_purchasing_carts_with_phone(
    carts: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return the carts with a phone number and at least one admitted entry. Only these can create a customer."""
    admitted_request_ids = entries.where("outcome = 'admitted'").select("request_id")
    return (
        carts.where("phone <> ''")
        .select(VISIT_COLUMNS)
        .join(admitted_request_ids, "request_id", "left_semi")
    )


def ring_up(tables: Tables, carts: DataFrame, entries: DataFrame) -> IdAssignment:
    """Compute one row per cart with its outcome and, if sold, its sale ID and total."""
    totals = (
        entries.where("outcome = 'admitted'")
        .groupBy("request_id")
        .agg(
            F.expr("CAST(size(collect_set(barcode_number)) AS bigint) AS line_count"),
            F.sum(line_amount()).alias("total_amount"),
        )
    )
    outcomes = (
        _flag_known_stores(tables, carts)
        .join(totals, "request_id", "left")
        .selectExpr(
            "request_id",
            "requested_at",
            "store_id",
            "phone",
            """CASE WHEN NOT known_store THEN 'unknown_store'
                WHEN too_large THEN 'too_large'
                WHEN line_count IS NULL THEN 'empty_cart'
                ELSE 'sold' END AS outcome""",
            "line_count",
            "total_amount",
        )
    )
    return assign_ids(
        outcomes, "sale_id", ["request_id"], tables.last_id("sale"), "outcome = 'sold'"
    )


def sale_lines(outcomes: DataFrame, entries: DataFrame) -> DataFrame:
    """Build the sale_detail rows for sold carts, aggregating entries with the same barcode into one line."""
    return (
        entries.where("outcome = 'admitted'")
        .join(outcomes.select("request_id", "sale_id"), "request_id")
        .groupBy("request_id", "sale_id", "barcode_number", "unit_price")
        .agg(F.sum("quantity").alias("quantity"))
        .select("sale_id", "barcode_number", "quantity", "unit_price")
    )


def book_sales(
    tables: Tables, carts: DataFrame, entries: DataFrame, visits: DataFrame
) -> tuple[Change, DataFrame]:
    """Build the change that records sales, sale lines, accounts, points and outcome logs.

    Also returns the result of `resolve_accounts` for `visits`.
    """
    tasks = {
        "sales": partial(ring_up, tables, carts, entries),
        "accounts": partial(resolve_accounts, tables, visits),
    }
    (cart_outcomes, last_id), resolved_accounts = run_concurrently(
        tables.spark, tasks
    ).values()
    customers = resolved_accounts.where("phone <> ''").select(
        "phone", "customer_id", "was_member", "joined_by"
    )
    outcomes = lookup_join(cart_outcomes, customers, "phone").select(
        "request_id",
        "requested_at",
        "store_id",
        "outcome",
        F.expr("IF(sale_id IS NULL, NULL, customer_id) AS customer_id"),
        "line_count",
        "total_amount",
        (
            points_for_sale()
            * F.expr("IF(was_member OR joined_by <= request_id, 1, 0)")
        ).alias("points_earned"),
        "sale_id",
    )
    sales_change = Change(
        append={
            "sale": outcomes.where("outcome = 'sold'").withColumnRenamed(
                "requested_at", "sale_date"
            ),
            "sale_detail": sale_lines(cart_outcomes, entries),
            CART_OUTCOMES: outcomes,
            REFUSED_CART_ENTRIES: entries.where("outcome <> 'admitted'"),
        },
        last_ids={"sale": last_id},
    )
    return (
        sales_change | update_accounts(resolved_accounts, earned=outcomes),
        resolved_accounts,
    )


def checkout(tables: Tables, requests: DataFrame) -> Change:
    """Process a batch of carts into a single change covering sales, lines, stock, new customers and points."""
    settlement = settle_requests(requests, partial(cart_steps, tables))
    carts = settlement.requests
    entries = get_cart_entry_outcomes(settlement.steps)
    sales_change, _ = book_sales(
        tables, carts, entries, filter_purchasing_carts_with_phone(carts, entries)
    )
    return sales_change | settlement.stock_change


def _flag_known_stores(tables: Tables, carts: DataFrame) -> DataFrame:
    return with_match_flag(
        carts,
        tables.rows_for("store", carts.select("store_id")),
        "store_id",
        "known_store",
    )
