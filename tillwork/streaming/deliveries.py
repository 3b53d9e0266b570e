"""Matching the streams of purchase orders and receipts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.clock import week_start
from tillwork.operators.skew import lookup_join
from tillwork.runtime import materialise
from tillwork.sources.dataset import DataSet, open_working_dataset
from tillwork.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    open_file_stream,
    run_stream,
)
from tillwork.streaming.summaries import collect_distinct_periods
from tillwork.tables import PERIOD_COLUMN, Change

DELIVERY_STATUS = "delivery_status"
SEEN_RECEIPTS = "seen_receipts"

_ORDER_COLUMNS = ["order_id", "store_id", "supplier_id", "order_date"]
_RECEIPT_COLUMNS = ["order_id", "receipt_id", "supplied_at"]
_WEEK = timedelta(weeks=1)


def order_delivery_stream(
    spark: SparkSession,
    source: str,
    *,
    dataset: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain each order's status: delivered if a receipt is dated within seven days after it, else missed.

    Either side may arrive first, with any delay. Returns the status with the earliest on-time receipt.
    """
    target = open_working_dataset(spark, source, dataset)
    orders = open_file_stream(spark, source, "purchase_order", pace).select(
        _ORDER_COLUMNS
    )
    receipts = open_file_stream(spark, source, "supply_record", pace).select(
        _RECEIPT_COLUMNS
    )
    run_stream(
        target,
        "order_delivery_stream",
        orders.unionByName(receipts, allowMissingColumns=True),
        _match_receipts_to_orders,
        pace,
    )
    return target.tables[DELIVERY_STATUS].drop("order_date")


def _match_receipts_to_orders(dataset: DataSet, batch: DataFrame) -> Change:
    """Recompute delivery status for the weekly partitions that this micro-batch can affect.

    An on-time receipt falls in its order's week or the next. Each new receipt therefore needs only two
    weeks of orders, and each new order only two weeks of receipts; the rest of the history is not read.
    """
    batch_df = materialise(batch)
    orders = batch_df.where("receipt_id IS NULL")
    receipts = batch_df.where("receipt_id IS NOT NULL").select(_RECEIPT_COLUMNS)
    if DELIVERY_STATUS in dataset:
        order_weeks = collect_distinct_periods(orders, week_start("order_date"))
        receipt_weeks = collect_distinct_periods(receipts, week_start("supplied_at"))
        batch_weeks = {*order_weeks, *receipt_weeks}
        existing_status = dataset.periods(
            DELIVERY_STATUS, batch_weeks | {week - _WEEK for week in receipt_weeks}
        )
        orders = orders.unionByName(existing_status.drop("status"))
        receipts = receipts.unionByName(
            dataset.periods(
                SEEN_RECEIPTS, batch_weeks | {week + _WEEK for week in order_weeks}
            )
        )

    on_time_receipts = lookup_join(
        receipts, orders.select(_ORDER_COLUMNS), "order_id", "inner"
    ).where("supplied_at BETWEEN order_date AND order_date + INTERVAL 168 HOURS")
    status = (
        orders.unionByName(on_time_receipts)
        .groupBy(_ORDER_COLUMNS)
        .agg(
            F.expr(
                "min(IF(receipt_id IS NULL, NULL, struct(supplied_at, receipt_id))) AS earliest"
            )
        )
        .withColumn("status", F.expr("IF(earliest IS NULL, 'missed', 'delivered')"))
        .select(
            *_ORDER_COLUMNS, "status", "earliest.receipt_id", "earliest.supplied_at"
        )
    )
    return Change(
        replace_periods={
            DELIVERY_STATUS: status.withColumn(PERIOD_COLUMN, week_start("order_date")),
            SEEN_RECEIPTS: receipts.withColumn(
                PERIOD_COLUMN, week_start("supplied_at")
            ),
        }
    )
