"""Jobs that replay multiple request kinds in a single global order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.model import INVENTORY_KEY
from tillwork.operators.desks import (
    RECEIVING_WORKFLOW,
    MEMBERSHIP_WORKFLOW,
    PURCHASING_WORKFLOW,
    CHECKOUT_WORKFLOW,
    get_all_open_requests,
    filter_unprocessed_requests,
)
from tillwork.operators.frames import union_all
from tillwork.operators.replay import replay_requests, replay_stock
from tillwork.runtime import materialise, temporary_steps
from tillwork.sources.dataset import open_working_dataset
from tillwork.sources.export import read_export
from tillwork.sources.requests import ORDER, RECEIPT, SALE, extract_requests
from tillwork.tables import Change

REPLAYED_STOCK_REQUESTS = "replayed_stock_requests"
LATEST_STOCK_REPLAY = "latest_stock_replay"

# SQL expressions that select kind, record_id and customer_id from each workflow's outcome table.
_JOURNAL_COLUMNS = {
    CHECKOUT_WORKFLOW: (repr(SALE), "sale_id", "customer_id"),
    PURCHASING_WORKFLOW: (repr(ORDER), "order_id", "NULL"),
    RECEIVING_WORKFLOW: (repr(RECEIPT), "receipt_id", "NULL"),
    MEMBERSHIP_WORKFLOW: ("kind", "NULL", "customer_id"),
}


def replay_request_log(
    spark: SparkSession, source: str, *, dataset: str | None = None
) -> DataFrame:
    """Replay the whole request log in order, and publish the next version of the dataset.

    Carts, orders, receipts and registrations see each other's effects. Returns one row per
    request: its kind, its outcome, the record_id of the sale, order or receipt it created, and
    the associated customer_id.
    """
    working_dataset = open_working_dataset(spark, source, dataset)
    tables = working_dataset.tables
    requests_df = get_all_open_requests(
        tables, read_export(spark, source, "request_log")
    )
    with temporary_steps(spark):
        working_dataset.commit(replay_requests(tables, materialise(requests_df)))
    published_tables = working_dataset.tables
    return union_all(
        published_tables[workflow.outcome_table].selectExpr(
            "request_id",
            f"{kind_expr} AS kind",
            "outcome",
            f"{record_id_expr} AS record_id",
            f"{customer_id_expr} AS customer_id",
        )
        for workflow, (
            kind_expr,
            record_id_expr,
            customer_id_expr,
        ) in _JOURNAL_COLUMNS.items()
    )


def replay_stock_requests(
    spark: SparkSession, source: str, *, dataset: str | None = None
) -> DataFrame:
    """Replay only the stock movements of carts and deliveries, and write the final inventory.

    Delivered stock is available to later carts only. Returns every inventory item with this run's
    sold units, received units and rejected entries. No sales are posted, so this job replaces
    checkout in a dataset that only tracks stock. A sum that overflows 64 bits is null.
    """
    working_dataset = open_working_dataset(spark, source, dataset)
    tables = working_dataset.tables
    stock_requests_df = extract_requests(
        read_export(spark, source, "request_log"), SALE, RECEIPT
    )
    processed_table_names = (
        REPLAYED_STOCK_REQUESTS,
        CHECKOUT_WORKFLOW.outcome_table,
        RECEIVING_WORKFLOW.outcome_table,
    )
    with temporary_steps(spark):
        unprocessed_df = materialise(
            filter_unprocessed_requests(
                stock_requests_df, tables, *processed_table_names
            )
        )
        steps_df, stock_change = replay_stock(tables, unprocessed_df)
        metrics_df = (
            steps_df.where("fault IS NULL")
            .groupBy(INVENTORY_KEY)
            .agg(
                F.expr("try_sum(IF(accepted AND units < 0, -units, 0)) AS sold_units"),
                F.expr("try_sum(greatest(units, 0)) AS received_units"),
                F.expr("count_if(NOT accepted) AS refused_entries"),
            )
        )
        appends = {REPLAYED_STOCK_REQUESTS: unprocessed_df.select("request_id")}
        working_dataset.commit(
            stock_change
            | Change(append=appends, replace={LATEST_STOCK_REPLAY: metrics_df})
        )
    published_tables = working_dataset.tables
    metric_exprs = (
        f"IF(refused_entries IS NULL, 0, {name}) AS {name}"
        for name in metrics_df.columns[len(INVENTORY_KEY) :]
    )
    # The patched inventory is a union. Without an explicit shuffle, the join fails if another job enters
    # `temporary_steps` between planning and execution.
    inventory_df = published_tables.store_inventory.hint(
        "rebalance", *INVENTORY_KEY
    ).join(published_tables[LATEST_STOCK_REPLAY], INVENTORY_KEY, "left")
    return inventory_df.selectExpr(*INVENTORY_KEY, *metric_exprs, "stock_quantity")
