"""Dry-run jobs that preview each stage of processing the open requests, without committing anything.

The request log is read from `source`. Tables are read from `dataset` if it has a published version,
and then reflect earlier batches; otherwise they are also read from `source`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.model import INVENTORY_KEY
from tillwork.operators import checkout
from tillwork.operators.accounts import resolve_accounts
from tillwork.operators.desks import RECEIVING_WORKFLOW, CHECKOUT_WORKFLOW, Workflow
from tillwork.operators.receiving import get_requested_order_lines, delivery_steps
from tillwork.operators.settlement import Settlement, settle_requests, settle_steps
from tillwork.operators.stock import get_updated_inventory
from tillwork.runtime import materialise
from tillwork.sources.dataset import open_working_dataset
from tillwork.sources.export import read_export
from tillwork.tables import Tables


def price_cart_lines(
    spark: SparkSession, source: str, *, dataset: str | None = None
) -> DataFrame:
    """Return each cart entry with its store's price, or the reason it is invalid."""
    return checkout.cart_steps(
        *_load_open_requests(CHECKOUT_WORKFLOW, spark, source, dataset)
    ).selectExpr(
        "request_id",
        "line_no",
        *INVENTORY_KEY,
        "quantity",
        "selling_price AS unit_price",
        "coalesce(fault, 'priced') AS outcome",
    )


def allocate_stock(
    spark: SparkSession, source: str, *, dataset: str | None = None
) -> DataFrame:
    """Allocate stock to cart entries in request order and return each entry's outcome."""
    return _allocate_cart_entries(spark, source, dataset).select(
        "request_id", "line_no", "outcome", "unit_price", "stock_after"
    )


def lost_sales(
    spark: SparkSession, source: str, *, dataset: str | None = None
) -> DataFrame:
    """Return the units and revenue lost to insufficient stock per inventory item, and the first cart affected.

    Rejected quantities are unbounded, so they are summed as doubles.
    """
    rejected_df = _allocate_cart_entries(spark, source, dataset).where(
        "outcome = 'insufficient_stock'"
    )
    return rejected_df.groupBy(INVENTORY_KEY).agg(
        F.expr("count(*) AS refused_entries"),
        F.expr("min(request_id) AS first_request_id"),
        F.expr("sum(DOUBLE(quantity)) AS lost_units"),
        F.expr("sum(DOUBLE(quantity) * unit_price) AS lost_revenue"),
    )


def resolve_customers(
    spark: SparkSession, source: str, *, dataset: str | None = None
) -> DataFrame:
    """Resolve each phone number on a sellable cart to an existing account, or a new one and the cart creating it."""
    tables, (carts_df, steps_df) = _settle_carts(spark, source, dataset)
    return resolve_accounts(
        tables,
        checkout.filter_purchasing_carts_with_phone(
            carts_df, checkout.get_cart_entry_outcomes(steps_df)
        ),
    ).selectExpr(
        "phone AS phone_number",
        "customer_id",
        """CASE WHEN created_by IS NULL THEN 'known'
                WHEN joined_by IS NULL THEN 'new_non_member'
                ELSE 'new_member' END AS outcome""",
        "created_by",
    )


def post_sales(
    spark: SparkSession, source: str, *, dataset: str | None = None
) -> DataFrame:
    """Return the sale lines that checking out the open carts would post."""
    tables, (carts_df, steps_df) = _settle_carts(spark, source, dataset)
    entries_df = checkout.get_cart_entry_outcomes(steps_df)
    return checkout.sale_lines(
        checkout.ring_up(tables, carts_df, entries_df).rows, entries_df
    )


def deplete_stock(
    spark: SparkSession, source: str, *, dataset: str | None = None
) -> DataFrame:
    """Return each inventory item's stock before and after the open carts."""
    return _compare_stock_levels(*_settle_carts(spark, source, dataset))


def restock(
    spark: SparkSession, source: str, *, dataset: str | None = None
) -> DataFrame:
    """Return each inventory item's stock before and after the open deliveries."""
    tables, receipts_df = _load_open_requests(
        RECEIVING_WORKFLOW, spark, source, dataset
    )
    build_steps = partial(
        delivery_steps, tables, get_requested_order_lines(tables, receipts_df)
    )
    return _compare_stock_levels(tables, settle_requests(receipts_df, build_steps))


def _load_open_requests(
    workflow: Workflow, spark: SparkSession, source: str, dataset: str | None
) -> tuple[Tables, DataFrame]:
    tables = open_working_dataset(spark, source, dataset).tables
    return tables, materialise(
        workflow.open_requests(tables, read_export(spark, source, "request_log"))
    )


def _allocate_cart_entries(
    spark: SparkSession, source: str, dataset: str | None
) -> DataFrame:
    return checkout.get_cart_entry_outcomes(
        settle_steps(
            checkout.cart_steps(
                *_load_open_requests(CHECKOUT_WORKFLOW, spark, source, dataset)
            )
        )
    )


def _settle_carts(
    spark: SparkSession, source: str, dataset: str | None
) -> tuple[Tables, Settlement]:
    tables, carts_df = _load_open_requests(CHECKOUT_WORKFLOW, spark, source, dataset)
    return tables, settle_requests(carts_df, partial(checkout.cart_steps, tables))


def _compare_stock_levels(tables: Tables, settlement: Settlement) -> DataFrame:
    stock_before_df = tables.store_inventory.selectExpr(
        *INVENTORY_KEY, "stock_quantity AS stock_before"
    )
    inventory_df = stock_before_df.join(
        get_updated_inventory(settlement.steps), INVENTORY_KEY, "left"
    )
    return inventory_df.selectExpr(
        *stock_before_df.columns,
        "coalesce(stock_quantity, stock_before) AS stock_after",
    )
