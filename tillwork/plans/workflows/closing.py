"""Daily close: process requests by trading day, reorder stock, and record each store's closing metrics."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.checkout import CART_OUTCOMES
from tillwork.operators.desks import ALL_REQUEST_KINDS, get_all_open_requests
from tillwork.operators.frames import union_all
from tillwork.operators.ordering import (
    LATEST_REORDER,
    REORDER_TARGET,
    REORDER_THRESHOLD,
    reorder,
    validate_reorder_target,
)
from tillwork.operators.receiving import DELIVERED_LINES
from tillwork.operators.replay import replay_requests
from tillwork.runtime import materialise, create_local_df, temporary_steps
from tillwork.sources.dataset import open_working_dataset
from tillwork.sources.export import read_export
from tillwork.tables import Change, Tables

CLOSING_METRICS = "closing_figures"

# Progress key that stores the date ordinal of the last closed day.
_CLOSING_PROGRESS_KEY = "close_trading_days"
_CLOSING_TIME = time(23, 59, 59)
_METRIC_COLUMNS = (
    "sale_count",
    "total_sales",
    "restocked_units",
    "inventory_value",
    "reorder_count",
    "reordered_units",
)


def close_trading_days(
    spark: SparkSession,
    source: str,
    *,
    dataset: str | None = None,
    threshold: int = REORDER_THRESHOLD,
    target: int = REORDER_TARGET,
) -> DataFrame:
    """Process the request log by trading day, reorder at each close, and return the closing metrics.

    A request's trading day is the running maximum of the request dates, so a late-arriving request
    never reopens a day. Each day is committed atomically, and a rerun resumes after the last closed
    day. The result has one row per store and day; a metric is null if it overflows 64 bits.
    """
    validate_reorder_target(threshold, target)
    working_dataset = open_working_dataset(spark, source, dataset)
    request_log_df = read_export(spark, source, "request_log").where(
        F.col("kind").isin(*ALL_REQUEST_KINDS)
    )
    for day, end_request_id in _find_trading_days(request_log_df):
        if day.toordinal() <= working_dataset.progress.get(_CLOSING_PROGRESS_KEY, 0):
            continue
        with temporary_steps(spark):
            opening_tables = working_dataset.tables
            log_to_date_df = (
                request_log_df
                if end_request_id is None
                else request_log_df.where(F.col("request_id") < end_request_id)
            )
            replay_change = replay_requests(
                opening_tables,
                materialise(get_all_open_requests(opening_tables, log_to_date_df)),
            )
            closing_tables = opening_tables.after(replay_change)
            daily_change = replay_change | reorder(
                closing_tables, threshold, target, datetime.combine(day, _CLOSING_TIME)
            )
            metrics_df = _compute_closing_metrics(closing_tables, daily_change).select(
                F.lit(day).alias("trading_day"), "*"
            )
            working_dataset.commit(
                daily_change
                | Change(
                    append={CLOSING_METRICS: metrics_df},
                    progress={_CLOSING_PROGRESS_KEY: day.toordinal()},
                )
            )
    if CLOSING_METRICS in working_dataset:
        return working_dataset.tables[CLOSING_METRICS]
    return create_local_df(
        spark,
        [],
        ", ".join(
            [
                "trading_day date",
                *(f"{name} bigint" for name in ("store_id", *_METRIC_COLUMNS)),
            ]
        ),
    )


def _find_trading_days(request_log_df: DataFrame) -> list[tuple[date, int | None]]:
    """Return each trading day with the first request ID of the next one (None for the last day).

    A date is a trading day only if it first appears in the log before every later date. The collect
    is safe because it returns only one row per calendar date.
    """
    first_request_ids = (
        request_log_df.groupBy(F.to_date("requested_at"))
        .agg(F.min("request_id"))
        .collect()
    )
    days, end_request_id = [], None
    for day, first_request_id in sorted(first_request_ids, reverse=True):
        if end_request_id is None or first_request_id < end_request_id:
            days.append((day, end_request_id))
            end_request_id = first_request_id
    return days[::-1]


def _compute_closing_metrics(closing_tables: Tables, daily_change: Change) -> DataFrame:
    """Aggregate `_METRIC_COLUMNS` per store from a union of amounts, where null marks a 64-bit overflow."""
    sales_df = daily_change.append[CART_OUTCOMES].where("outcome = 'sold'")
    reordered_df = daily_change.replace[LATEST_REORDER].where("order_id IS NOT NULL")
    metric_sources = {
        "listed": (closing_tables.store, "0L"),
        "sale_count": (sales_df, "1L"),
        "total_sales": (sales_df, "total_amount"),
        "restocked_units": (
            daily_change.append[DELIVERED_LINES].where("NOT not_stocked"),
            "supplied_quantity",
        ),
        "inventory_value": (
            closing_tables.store_inventory,
            "try_multiply(stock_quantity, selling_price)",
        ),
        "reorder_count": (reordered_df.select("store_id", "order_id").distinct(), "1L"),
        "reordered_units": (reordered_df, "order_quantity"),
    }
    amounts_df = union_all(
        df.selectExpr("store_id", f"'{name}' AS figure", f"{amount_expr} AS amount")
        for name, (df, amount_expr) in metric_sources.items()
    )
    sum_exprs = (
        f"IF(any(figure = '{name}' AND amount IS NULL), NULL, try_sum(IF(figure = '{name}', amount, 0))) AS {name}"
        for name in _METRIC_COLUMNS
    )
    return amounts_df.groupBy("store_id").agg(*map(F.expr, sum_exprs))
