"""Weekly best sellers, computed from separate streams of sales and sale lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.clock import week_start
from tillwork.functions.retail import line_amount
from tillwork.operators.frames import prune_history
from tillwork.operators.rankings import rank_product_names
from tillwork.operators.skew import lookup_join
from tillwork.runtime import materialise
from tillwork.sources.dataset import DataSet, open_working_dataset
from tillwork.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    open_file_stream,
    run_stream,
)
from tillwork.streaming.summaries import merge_summary
from tillwork.tables import PERIOD_COLUMN, Change

WEEKLY_BEST_SELLERS = "weekly_best_sellers"
WEEKLY_PRODUCT_SALES = "weekly_product_sales"
PLACED_SALES = "placed_sales"
UNMATCHED_LINES = "waiting_lines"

_RANKING_KEY = ["state", "week_start"]
_MEASURES = ["total_quantity", "total_sales"]


def best_sellers_stream(
    spark: SparkSession,
    source: str,
    *,
    dataset: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    k: int = 20
) -> DataFrame:
    """Maintain and return the top `k` best-selling product names per state and week.

    A line may arrive before or after its sale, with any delay; it is counted once both have arrived.
    Only the weeks affected by a micro-batch are re-ranked.
    """
    target = open_working_dataset(spark, source, dataset)
    sales = open_file_stream(spark, source, "sale", pace).select(
        "sale_id", "store_id", "sale_date"
    )
    lines = open_file_stream(spark, source, "sale_detail", pace).select(
        "sale_id",
        "barcode_number",
        F.expr("quantity AS total_quantity"),
        line_amount().alias("total_sales"),
    )
    combined_stream = sales.unionByName(lines, allowMissingColumns=True)
    run_stream(
        target,
        "best_sellers_stream",
        combined_stream,
        partial(_refresh_ranking, k),
        pace,
    )
    return target.tables[WEEKLY_BEST_SELLERS].select(
        *_RANKING_KEY, "ranking", "product_name", *_MEASURES
    )


def _refresh_ranking(k: int, dataset: DataSet, batch: DataFrame) -> Change:
    tables = dataset.tables
    sales_with_state = lookup_join(
        batch.where("store_id IS NOT NULL"),
        tables.store.select("store_id", "state"),
        "store_id",
        "inner",
    )
    sales = new_sales = materialise(
        sales_with_state.select(
            "sale_id", "state", week_start("sale_date").alias("week_start")
        )
    )
    lines = batch.where("barcode_number IS NOT NULL").select(
        "sale_id", "barcode_number", *_MEASURES
    )
    if PLACED_SALES in tables:
        # Buffered lines already failed to match earlier sales, so only new lines are looked up in the history.
        sales = sales.unionByName(prune_history(tables[PLACED_SALES], lines, "sale_id"))
        lines = lines.unionByName(tables[UNMATCHED_LINES])

    # Matched lines are aggregated immediately. Unmatched lines keep their sale_id and are buffered.
    line_totals = materialise(
        lines.join(sales, "sale_id", "left")
        .groupBy(
            F.expr("IF(week_start IS NULL, sale_id, NULL) AS sale_id"),
            "barcode_number",
            *_RANKING_KEY
        )
        .agg(*(F.sum(measure).alias(measure) for measure in _MEASURES))
    )
    batch_metrics = line_totals.where("week_start IS NOT NULL").drop("sale_id")
    aggregations = dict.fromkeys(_MEASURES, "sum")
    weekly_sales = materialise(
        merge_summary(
            dataset,
            WEEKLY_PRODUCT_SALES,
            batch_metrics,
            aggregations,
            F.col("week_start"),
        )
    )
    ranking = rank_product_names(
        weekly_sales.join(tables.product_names, "barcode_number"),
        [*_RANKING_KEY, PERIOD_COLUMN],
        k,
    )
    return Change(
        append={PLACED_SALES: new_sales},
        replace={
            UNMATCHED_LINES: line_totals.where("week_start IS NULL").drop(*_RANKING_KEY)
        },
        replace_periods={
            WEEKLY_PRODUCT_SALES: weekly_sales,
            WEEKLY_BEST_SELLERS: ranking,
        },
    )
