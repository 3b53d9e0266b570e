"""Revenue per store, updated incrementally as sales arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.clock import hour_start, week_start
from tillwork.operators.frames import filter_new_keys
from tillwork.operators.skew import with_match_flag
from tillwork.runtime import materialise, temporary_steps
from tillwork.sources.dataset import DataSet, open_tables, open_working_dataset
from tillwork.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    open_file_stream,
    run_stream,
)
from tillwork.streaming.summaries import merge_summary
from tillwork.tables import Change

DAILY_SALES = "daily_sales"
MERGED_SALES = "merged_sales"
HOURLY_REVENUE = "hourly_takings"


def merge_daily_sales(dataset: DataSet, sales: DataFrame) -> None:
    """Upsert a batch of sales into `DAILY_SALES`, rewriting only the affected daily partitions.

    The merged sale IDs are committed with the aggregates, so a redelivered sale is counted once
    and a new sale is counted however late it arrives.
    """
    batch_metrics = sales.selectExpr(
        "sale_id",
        "store_id",
        "to_date(sale_date) AS sale_day",
        "1L AS sale_count",
        "BIGINT(customer_id IS NULL) AS anonymous_count",
        "total_amount AS total_sales",
        "sale_date AS last_sale_at",
    )
    aggregations = {
        "sale_count": "sum",
        "anonymous_count": "sum",
        "total_sales": "sum",
        "last_sale_at": "max",
    }
    with temporary_steps(dataset.spark):
        if MERGED_SALES in dataset:
            batch_metrics = materialise(
                filter_new_keys(batch_metrics, dataset.tables[MERGED_SALES], "sale_id")
            )
            if batch_metrics.isEmpty():
                return
        daily_summary = merge_summary(
            dataset,
            DAILY_SALES,
            batch_metrics.drop("sale_id"),
            aggregations,
            F.col("sale_day"),
        )
        dataset.commit(
            Change(
                append={MERGED_SALES: batch_metrics.select("sale_id")},
                replace_periods={DAILY_SALES: daily_summary},
            )
        )


def daily_sales_upsert(
    spark: SparkSession, source: str, *, dataset: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the sales in `source` into the daily revenue per store, and return the updated table.

    Sales are merged in `batches` commits of roughly equal size, so a failure loses at most one batch of work.
    """
    target = open_working_dataset(spark, source, dataset)
    sales = open_tables(spark, source).sale
    quantiles = [i / batches for i in range(1, batches + 1)]
    upper_bounds = (
        sales.agg(F.percentile_approx("sale_id", quantiles, 100)).first()[0] or []
    )
    for upper_bound in upper_bounds[:-1]:
        merge_daily_sales(target, sales.where(f"sale_id <= {upper_bound}"))
        sales = sales.where(f"sale_id > {upper_bound}")
    merge_daily_sales(target, sales)
    return target.tables[DAILY_SALES]


def store_takings_stream(
    spark: SparkSession,
    source: str,
    *,
    dataset: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly total and member revenue per store. Late sales update their event-time hour."""
    target = open_working_dataset(spark, source, dataset)
    sales = open_file_stream(spark, source, "sale", pace)
    run_stream(target, "store_takings_stream", sales, _merge_hourly_revenue, pace)
    return target.tables[HOURLY_REVENUE]


def _merge_hourly_revenue(dataset: DataSet, sales: DataFrame) -> Change:
    batch_metrics = with_match_flag(
        sales, dataset.tables.member, "customer_id", "is_member"
    ).select(
        "store_id",
        hour_start("sale_date").alias("hour_start"),
        F.expr("1L AS sale_count"),
        F.expr("total_amount AS total_sales"),
        F.expr("IF(is_member, total_amount, 0) AS member_sales"),
        F.expr("total_amount AS largest_sale"),
    )
    aggregations = {
        "sale_count": "sum",
        "total_sales": "sum",
        "member_sales": "sum",
        "largest_sale": "max",
    }
    hourly_summary = merge_summary(
        dataset, HOURLY_REVENUE, batch_metrics, aggregations, week_start("hour_start")
    )
    return Change(replace_periods={HOURLY_REVENUE: hourly_summary})
