"""Delivery lead time prediction."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.clock import timestamp_literal_sql
from tillwork.operators.ordering import with_lead_times
from tillwork.operators.skew import lookup_join
from tillwork.runtime import materialise
from tillwork.sources.dataset import Source, open_tables

TRAINING_CUTOFF = datetime(2025, 6, 1)

# Weight of the chain-wide median prior, as an equivalent number of a supplier's own deliveries.
_PRIOR_WEIGHT = 0.25


def delivery_time_model(
    spark: SparkSession, source: Source, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the lead time in hours of each order placed on or after `cutoff`, from earlier deliveries.

    A prediction is the supplier's typical lead time plus an effect for the order's weekday. Both are
    medians, which minimise absolute error and are robust to receipts recorded late. Estimates for
    suppliers with little or no history are shrunk towards the chain-wide median.
    """
    orders = materialise(with_lead_times(open_tables(spark, source))).selectExpr(
        "*", "weekday(to_date(order_date)) AS weekday"
    )
    training_df = orders.where(
        f"lead_hours IS NOT NULL AND first_supplied_at < {timestamp_literal_sql(cutoff)}"
    )
    # Estimate weekday effects from the residuals against each supplier's median, then re-estimate
    # the supplier effects with the weekday effects removed.
    supplier_medians = training_df.groupBy("supplier_id").agg(
        F.expr(f"{_approx_median_sql('lead_hours')} AS guess")
    )
    weekday_exprs = (
        _approx_median_sql(f"IF(weekday = {weekday}, lead_hours - guess, NULL)")
        for weekday in range(7)
    )
    global_median, *weekday_effects = (
        lookup_join(training_df, supplier_medians, "supplier_id")
        .selectExpr(_approx_median_sql("guess"), *weekday_exprs)
        .first()
    )
    weekday_effect_expr = (
        f"array({', '.join(f'{hours}D' for hours in weekday_effects)})[weekday]"
    )
    shrinkage_expr = f"count(*) / (count(*) + {_PRIOR_WEIGHT}D)"
    supplier_effects = training_df.groupBy("supplier_id").agg(
        F.expr(
            f"({_approx_median_sql(f'lead_hours - {weekday_effect_expr}')} - {global_median}D) * {shrinkage_expr} AS slower_by"
        )
    )
    return lookup_join(
        orders.where(f"order_date >= {timestamp_literal_sql(cutoff)}"),
        supplier_effects,
        "supplier_id",
    ).selectExpr(
        "order_id",
        "supplier_id",
        "lead_hours AS actual_hours",
        f"greatest({global_median}D + coalesce(slower_by, 0) + {weekday_effect_expr}, 0D) AS predicted_hours",
    )


def _approx_median_sql(value_expr: str) -> str:
    """Build SQL for an approximate median, whose mergeable sketch avoids sending all of a supplier's orders to one task."""
    return f"coalesce(percentile_approx({value_expr}, 0.5), 0D)"
