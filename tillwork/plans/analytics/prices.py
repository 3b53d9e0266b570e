"""Price history and price elasticity, derived from sale lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.model import INVENTORY_KEY
from tillwork.operators.skew import SLICE_COLUMN, split_hot_groups
from tillwork.runtime import materialise
from tillwork.sources.dataset import Source, open_tables

_SALE_ORDER = ["sale_date", "sale_id"]


def price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct price validity periods (SCD Type 2) per store and product from the prices paid.

    A period is a run of consecutive sales at the same price, and is valid until the next one starts.
    """
    tables = open_tables(spark, source)
    # A product has at most one line per sale, so slicing a hot store's sales also slices each of its products.
    regular_sales, hot_sales = split_hot_groups(
        tables.sale.select("store_id", *_SALE_ORDER), ["store_id"], _SALE_ORDER
    )
    if hot_sales is None:
        return _find_price_runs(
            tables.sale_detail.join(regular_sales, "sale_id"), INVENTORY_KEY
        )
    sales = regular_sales.unionByName(hot_sales, allowMissingColumns=True)
    runs = materialise(
        _find_price_runs(
            tables.sale_detail.join(sales, "sale_id"), [*INVENTORY_KEY, SLICE_COLUMN]
        )
    )
    return (
        runs.where(f"{SLICE_COLUMN} IS NULL")
        .drop(SLICE_COLUMN)
        .unionByName(
            _merge_runs_across_slices(runs.where(f"{SLICE_COLUMN} IS NOT NULL"))
        )
    )


def price_elasticity(
    spark: SparkSession, source: Source, *, min_lines: int = 30
) -> DataFrame:
    """Fit a least-squares regression of log quantity per purchase on log price, for each product.

    The slope is the elasticity. A product needs at least `min_lines` paid lines and two distinct prices.
    """
    return (
        open_tables(spark, source)
        .sale_detail.where("unit_price > 0 AND quantity > 0")
        .groupBy("barcode_number")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count(DISTINCT unit_price) AS price_count"),
            F.expr("round(regr_slope(ln(quantity), ln(unit_price)), 6) AS elasticity"),
            F.expr(
                "round(regr_intercept(ln(quantity), ln(unit_price)), 6) AS intercept"
            ),
        )
        .where(f"line_count >= {min_lines:d} AND price_count > 1")
    )


def _find_price_runs(lines: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Return the runs of consecutive equal prices in each partition, numbered from 1."""
    # A leading hash column lets the sort distinguish groups by its eight-byte prefix comparison.
    window_spec = f"PARTITION BY group_hash, {', '.join(partition_cols)} ORDER BY {', '.join(_SALE_ORDER)}"
    return (
        lines.withColumn("group_hash", F.xxhash64(*partition_cols))
        .selectExpr(
            "*",
            f"lag(unit_price) OVER ({window_spec}) AS price_before",
            f"sum(quantity) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) - quantity AS units_before",
            f"sum(quantity) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS all_units",
        )
        .where("unit_price IS DISTINCT FROM price_before")
        .selectExpr(
            *partition_cols,
            f"BIGINT(row_number() OVER ({window_spec})) AS period_no",
            "unit_price",
            "sale_date AS valid_from",
            f"lead(sale_date) OVER ({window_spec}) AS valid_to",
            f"coalesce(lead(units_before) OVER ({window_spec}), all_units) - units_before AS total_quantity",
        )
    )


def _merge_runs_across_slices(runs: DataFrame) -> DataFrame:
    """Renumber each hot key's price runs across its slices, merging runs split by a slice boundary."""
    over_clause = (
        f"OVER (PARTITION BY {', '.join(INVENTORY_KEY)} ORDER BY {SLICE_COLUMN})"
    )
    slice_boundaries = (
        runs.groupBy(*INVENTORY_KEY, SLICE_COLUMN)
        .agg(
            F.expr("count(*) AS run_count"),
            F.expr("min(valid_from) AS starts_at"),
            F.expr("min_by(unit_price, period_no) AS first_price"),
            F.expr("max_by(unit_price, period_no) AS last_price"),
        )
        .selectExpr("*", f"first_price <=> lag(last_price) {over_clause} AS continues")
        .selectExpr(
            *INVENTORY_KEY,
            SLICE_COLUMN,
            f"sum(run_count - INT(continues)) {over_clause} - run_count AS runs_before",
            f"lead(IF(continues, NULL, starts_at)) {over_clause} AS next_start",
        )
    )
    return (
        runs.join(slice_boundaries, [*INVENTORY_KEY, SLICE_COLUMN])
        .groupBy(
            *INVENTORY_KEY,
            F.expr("period_no + runs_before").alias("period_no"),
            "unit_price",
        )
        .agg(
            F.expr("min(valid_from) AS valid_from"),
            F.expr("max(coalesce(valid_to, next_start)) AS valid_to"),
            F.expr("sum(total_quantity) AS total_quantity"),
        )
    )
