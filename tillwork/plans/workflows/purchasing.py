"""Jobs that create purchase orders and receive supplier deliveries."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwork.model import DEFAULT_NOW, INVENTORY_KEY
from tillwork.operators.desks import RECEIVING_WORKFLOW, PURCHASING_WORKFLOW
from tillwork.operators.ordering import (
    LATEST_REORDER,
    REORDER_TARGET,
    REORDER_THRESHOLD,
    reorder,
    with_pending_units,
)
from tillwork.operators.receiving import receive_all_pending
from tillwork.operators.skew import lookup_join
from tillwork.plans.workflows.batches import run_workflow
from tillwork.runtime import temporary_steps
from tillwork.sources.dataset import open_working_dataset

log = logging.getLogger(__name__)


def create_purchase_orders(
    spark: SparkSession, source: str, *, dataset: str | None = None
) -> DataFrame:
    """Turn the log's order requests into purchase orders.

    Returns each request's outcome: unknown_store, unknown_supplier, too_large, empty_order or created.
    """
    return run_workflow(PURCHASING_WORKFLOW, spark, source, dataset)[
        PURCHASING_WORKFLOW.outcome_table
    ].select(
        "request_id",
        "outcome",
        "order_id",
        "line_count",
        "total_quantity",
        "not_supplied_count",
        "bad_quantity_count",
    )


def auto_reorder(
    spark: SparkSession,
    source: str,
    *,
    dataset: str | None = None,
    threshold: int = REORDER_THRESHOLD,
    target: int = REORDER_TARGET,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Reorder each low-stock item that has no pending order up to `target`, from its cheapest supplier.

    Returns each such item's outcome (ordered or no_supplier) and logs the number of orders created.
    """
    working_dataset = open_working_dataset(spark, source, dataset)
    tables_before = working_dataset.tables
    with temporary_steps(spark):
        change = reorder(tables_before, threshold, target, now)
        working_dataset.commit(change)
    log.info(
        "created %d purchase orders",
        change.last_ids["purchase_order"] - tables_before.last_id("purchase_order"),
    )
    return lookup_join(
        working_dataset.tables[LATEST_REORDER],
        tables_before.product_names,
        "barcode_number",
        "inner",
    ).select(
        *INVENTORY_KEY,
        "product_name",
        "stock_quantity",
        "outcome",
        "supplier_id",
        "order_quantity",
        "order_id",
    )


def receive_orders(
    spark: SparkSession, source: str, *, dataset: str | None = None
) -> DataFrame:
    """Record the request log's deliveries against pending orders, and restock the stores.

    Returns each request's outcome: unknown_supplier, not_receivable, no_lines, too_large or received.
    """
    return run_workflow(RECEIVING_WORKFLOW, spark, source, dataset)[
        RECEIVING_WORKFLOW.outcome_table
    ].select(
        "request_id",
        "outcome",
        "receipt_id",
        "line_count",
        "supplied_units",
        "restocked_units",
    )


def replenishment_cycle(
    spark: SparkSession,
    source: str,
    *,
    dataset: str | None = None,
    threshold: int = REORDER_THRESHOLD,
    target: int = REORDER_TARGET,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Reorder low stock, receive every pending order in full, and return each item's stock before and after.

    Both stages are committed atomically, so a failure between them leaves no partial state.
    """
    working_dataset = open_working_dataset(spark, source, dataset)
    tables_before = working_dataset.tables
    with temporary_steps(spark):
        reorder_change = reorder(tables_before, threshold, target, now)
        working_dataset.commit(
            reorder_change
            | receive_all_pending(tables_before.after(reorder_change), now)
        )
    tables_after = working_dataset.tables
    return (
        with_pending_units(
            tables_before.store_inventory.selectExpr(
                *INVENTORY_KEY, "stock_quantity AS stock_before"
            ),
            tables_before,
        )
        .join(
            tables_after[LATEST_REORDER].selectExpr(
                *INVENTORY_KEY, "order_quantity AS reordered_units"
            ),
            INVENTORY_KEY,
            "left",
        )
        .join(
            tables_after.store_inventory.selectExpr(
                *INVENTORY_KEY, "stock_quantity AS stock_after"
            ),
            INVENTORY_KEY,
        )
        .fillna(0, "reordered_units")
    )
