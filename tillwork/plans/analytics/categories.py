"""Reports on the category hierarchy, which may be ragged and may contain cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.retail import line_amount
from tillwork.operators.graphs import ancestors
from tillwork.operators.skew import lookup_join
from tillwork.runtime import materialise
from tillwork.sources.dataset import Source, open_tables
from tillwork.tables import Tables


def category_closure(spark: SparkSession, source: Source) -> DataFrame:
    """Return the closure table: each category paired with itself and its ancestors, with roots and cycles flagged."""
    tables = open_tables(spark, source)
    closure = _build_category_closure(tables)
    # A category is part of a cycle if it is an ancestor of its own parent.
    reverse_paths = closure.selectExpr(
        "type_id AS parent_type_id", "ancestor_id AS type_id", "distance AS way_back"
    )
    ancestor_attributes = tables.product_type.join(
        reverse_paths, ["type_id", "parent_type_id"], "left"
    ).selectExpr(
        "type_id AS ancestor_id",
        "type_name AS ancestor_name",
        "parent_type_id IS NULL AS ancestor_is_root",
        "way_back IS NOT NULL AS ancestor_in_ring",
    )
    return closure.join(ancestor_attributes, "ancestor_id").select(
        "type_id",
        "ancestor_id",
        "ancestor_name",
        "distance",
        "ancestor_is_root",
        "ancestor_in_ring",
    )


def category_sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up product count, sale count, units and revenue per category, including all descendants.

    A product or sale counts once per category, even if several paths lead to it. Sale lines are
    never exploded by category before a shuffle: units are aggregated per product first, and each
    sale's categories are deduplicated in the partition that holds its lines.
    """
    tables = open_tables(spark, source)
    product_categories = materialise(
        tables.product_type_assignment.join(_build_category_closure(tables), "type_id")
        .groupBy("barcode_number")
        .agg(F.collect_set("ancestor_id").alias("type_ids"))
    )
    product_sales = tables.sale_detail.groupBy("barcode_number").agg(
        F.sum("quantity").alias("units"), F.sum(line_amount()).alias("amount")
    )
    category_totals = (
        product_categories.join(product_sales, "barcode_number", "left")
        .selectExpr("explode(type_ids) AS type_id", "units", "amount")
        .groupBy("type_id")
        .agg(
            F.expr("count(*) AS product_count"),
            F.expr("sum(units) AS total_quantity"),
            F.expr("sum(amount) AS total_sales"),
        )
    )
    sale_lines = tables.sale_detail.select("sale_id", "barcode_number").repartition(
        "sale_id"
    )
    sale_counts = (
        lookup_join(sale_lines, product_categories, "barcode_number", "inner")
        .groupBy("sale_id")
        .agg(F.expr("array_distinct(flatten(collect_list(type_ids))) AS type_ids"))
        .selectExpr("explode(type_ids) AS type_id")
        .groupBy("type_id")
        .agg(F.expr("count(*) AS sale_count"))
    )
    metric_cols = ["product_count", "sale_count", "total_quantity", "total_sales"]
    return (
        tables.product_type.join(category_totals, "type_id", "left")
        .join(sale_counts, "type_id", "left")
        .select("type_id", "type_name", *metric_cols)
        .fillna(0, metric_cols)
    )


def _build_category_closure(tables: Tables) -> DataFrame:
    nodes = tables.product_type.selectExpr(
        "type_id AS node", "parent_type_id AS parent"
    )
    return ancestors(nodes).toDF("type_id", "ancestor_id", "distance")
