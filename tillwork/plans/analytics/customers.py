"""Customer value scoring and cohort retention."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork.functions.clock import month_start
from tillwork.operators.habits import compute_rfm_metrics
from tillwork.operators.sequencing import assign_ids
from tillwork.runtime import run_concurrently, materialise
from tillwork.sources.dataset import Source, open_tables

NUM_RFM_SCORES = 5

# Maps each score column to its SQL measure. Recency is negated so that higher is always better.
_RFM_MEASURES = {
    "recency_score": "-recency_days",
    "frequency_score": "sale_count",
    "spend_score": "total_spent",
}


def customer_value_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score every purchasing customer from 1 to 5 on recency, frequency and spend (RFM).

    A score is 1 plus the number of quintile thresholds that the value strictly exceeds, so tied
    values get equal scores. The quintiles are exact.
    """
    customers = materialise(compute_rfm_metrics(open_tables(spark, source)))
    thresholds = run_concurrently(
        spark,
        {
            score: partial(_compute_quintile_thresholds, customers, measure)
            for score, measure in _RFM_MEASURES.items()
        },
    )
    score_exprs = (
        " + ".join(
            [
                "1L",
                *(f"INT({measure} > {threshold})" for threshold in thresholds[score]),
            ]
        )
        + f" AS {score}"
        for score, measure in _RFM_MEASURES.items()
    )
    return customers.selectExpr("*", *score_exprs)


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention per first-purchase cohort, up to the month of the chain's latest sale.

    A customer counts as returned if they buy in a later month after being inactive the month before.
    """
    tables = open_tables(spark, source)
    # Aggregate by month first, so even a high-volume account has only one row per month in the window.
    customer_window = Window.partitionBy("customer_id").orderBy("sale_month")
    cohort_activity = (
        tables.sale.where("customer_id IS NOT NULL")
        .groupBy("customer_id", month_start("sale_date").alias("sale_month"))
        .agg(F.sum("total_amount").alias("spent"))
        .withColumn("cohort_month", F.first("sale_month").over(customer_window))
        .withColumn(
            "pause",
            F.months_between("sale_month", F.lag("sale_month").over(customer_window)),
        )
        .groupBy(
            "cohort_month",
            F.expr("BIGINT(months_between(sale_month, cohort_month)) AS month_no"),
        )
        .agg(
            F.expr(
                "struct(count(*) AS active, count_if(pause > 1) AS returned, sum(spent) AS spent) AS figures"
            )
        )
    )
    max_month_no = F.months_between(
        F.trunc(F.lit(tables.latest_sale_day()).cast("date"), "month"), "cohort_month"
    )
    return (
        cohort_activity.groupBy("cohort_month")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(month_no, figures))) AS months"
            )
        )
        .withColumn(
            "month_no", F.explode(F.sequence(F.lit(0), max_month_no.cast("bigint")))
        )
        .selectExpr(
            "cohort_month",
            "month_no",
            "months[0].active AS cohort_size",
            "coalesce(months[month_no].active, 0) AS active_customers",
            "coalesce(months[month_no].returned, 0) AS returned_customers",
            "coalesce(months[month_no].spent, 0) AS total_sales",
            "active_customers / cohort_size AS retention",
        )
    )


def _compute_quintile_thresholds(customers: DataFrame, measure: str) -> list[int]:
    """Return the exact 20th, 40th, 60th and 80th percentiles of `measure`, or [] if there are no customers."""
    values = customers.selectExpr("customer_id", f"{measure} AS value")
    ranked, count = assign_ids(values, "place", ["value", "customer_id"])
    threshold_ranks = (
        [
            -(-count * quintile // NUM_RFM_SCORES)
            for quintile in range(1, NUM_RFM_SCORES)
        ]
        if count
        else []
    )
    value_by_rank = dict(
        ranked.where(F.col("place").isin(threshold_ranks))
        .select("place", "value")
        .collect()
    )
    return [value_by_rank[rank] for rank in threshold_ranks]
