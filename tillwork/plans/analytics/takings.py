"""Monthly revenue, margin and buyer metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.clock import month_start
from tillwork.functions.retail import line_amount
from tillwork.operators.ordering import get_cheapest_offers
from tillwork.operators.skew import lookup_join
from tillwork.sources.dataset import Source, open_tables

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# HyperLogLog sketches use 2 ** SKETCH_BITS registers, for a typical error of 1%.
SKETCH_BITS = 13


def regional_sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up monthly sale counts, revenue and exact distinct customers by store, city, state and chain."""
    tables = open_tables(spark, source)
    customer_sales = tables.sale.groupBy(
        month_start("sale_date").alias("sale_month"), "store_id", "customer_id"
    ).agg(F.expr("count(*) AS sales"), F.expr("sum(total_amount) AS amount"))
    rollup_cols = ["sale_month", "state", "city", "store_id"]
    level_expr = "array('store', 'city', 'state', 'chain')[grouping(state) + grouping(city) + grouping(store_id)]"
    return (
        lookup_join(
            customer_sales,
            tables.store.select("store_id", "state", "city"),
            "store_id",
            "inner",
        )
        .groupingSets([rollup_cols[:depth] for depth in (4, 3, 2, 1)], *rollup_cols)
        .agg(
            F.expr(f"{level_expr} AS area_level"),
            F.expr("sum(sales) AS sale_count"),
            F.expr("sum(amount) AS total_sales"),
            F.expr("count(DISTINCT customer_id) AS customer_count"),
        )
        .selectExpr(
            "sale_month",
            "area_level",
            *rollup_cols[1:],
            "sale_count",
            "total_sales",
            "customer_count",
            "total_sales / sale_count AS average_sale",
        )
    )


def gross_margin_by_brand(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly revenue and gross margin per brand, costing each unit at its cheapest offer.

    Products with no supplier offer have no known cost. Their revenue is reported as uncosted_revenue
    and excluded from the margin.
    """
    tables = open_tables(spark, source)
    return (
        tables.sale_lines.groupBy(
            "barcode_number", month_start("sale_date").alias("sale_month")
        )
        .agg(F.sum("quantity").alias("units"), F.sum(line_amount()).alias("amount"))
        .join(tables.catalog, "barcode_number")
        .join(get_cheapest_offers(tables), "barcode_number", "left")
        .groupBy("brand_id", "brand_name", "sale_month")
        .agg(
            F.expr("sum(units) AS total_quantity"),
            F.expr("sum(amount) AS revenue"),
            F.expr("sum(IF(supply_price IS NULL, amount, 0)) AS uncosted_revenue"),
            F.expr("sum(units * coalesce(supply_price, 0)) AS total_cost"),
        )
        .selectExpr("*", "revenue - uncosted_revenue - total_cost AS margin")
        .selectExpr(
            "*", "try_divide(margin, revenue - uncosted_revenue) AS margin_rate"
        )
    )


def approx_basket_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of sale totals per state, by month and overall."""
    tables = open_tables(spark, source)
    quantiles_expr = (
        f"percentile_approx(total_amount, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        lookup_join(
            tables.sale, tables.store.select("store_id", "state"), "store_id", "inner"
        )
        .withColumn("sale_month", month_start("sale_date"))
        .groupingSets([["state", "sale_month"], ["state"]], "state", "sale_month")
        .agg(F.expr("count(*) AS sale_count"), F.expr(f"{quantiles_expr} AS cuts"))
        .withColumn("sale_period", _period_label())
        .selectExpr(
            "state",
            "sale_period",
            "sale_count",
            "cuts[0] AS p50",
            "cuts[1] AS p90",
            "cuts[2] AS p99",
        )
    )


def approx_buyers_by_product(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct buyers of each product, by month and overall.

    Each month has a HyperLogLog sketch of bounded size, and the overall estimate comes from their union.
    """
    return (
        open_tables(spark, source)
        .sale_lines.where("customer_id IS NOT NULL")
        .groupBy("barcode_number", month_start("sale_date").alias("sale_month"))
        .agg(
            F.expr("count(*) AS lines"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
        )
        .groupingSets(
            [["barcode_number", "sale_month"], ["barcode_number"]],
            "barcode_number",
            "sale_month",
        )
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS estimate"),
        )
        .withColumn("sale_period", _period_label())
        .selectExpr(
            "barcode_number",
            "sale_period",
            "line_count",
            "least(estimate, line_count) AS buyers",
        )
    )


def _period_label() -> Column:
    """Format sale_month as `YYYY-MM`, or as `all` where it has been rolled up."""
    return F.expr("coalesce(left(STRING(sale_month), 7), 'all')")
