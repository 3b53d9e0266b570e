"""Top-k rankings of products that are frequently bought together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.text import matches, strip_or_default
from tillwork.operators.baskets import (
    repartition_by_sale,
    count_pairs,
    build_baskets,
    explode_baskets,
    assign_item_ids,
)
from tillwork.operators.sequencing import top_k_per_group
from tillwork.operators.skew import lookup_join
from tillwork.sources.dataset import Source, open_tables

# Fallback for a blank search term: milk.
DEFAULT_SEARCH_TEXT = "우유"


def bought_together(
    spark: SparkSession, source: Source, *, text: str = DEFAULT_SEARCH_TEXT, k: int = 3
) -> DataFrame:
    """Return the `k` product names most often sold with a product matching `text`, excluding the matches."""
    tables = open_tables(spark, source)
    is_match = matches("product_name", strip_or_default(text, DEFAULT_SEARCH_TEXT))
    matched_lines = lookup_join(
        tables.sale_detail,
        tables.product_names.where(is_match),
        "barcode_number",
        "left_semi",
    )
    basket_lines = tables.sale_detail.join(
        matched_lines.select("sale_id").distinct(), "sale_id", "left_semi"
    )
    return (
        lookup_join(
            basket_lines,
            tables.product_names.where(~is_match),
            "barcode_number",
            "inner",
        )
        .groupBy("sale_id", "product_name")
        .agg(F.sum("quantity").alias("quantity"))
        .groupBy("product_name")
        .agg(
            F.expr("count(*) AS together_sale_count"),
            F.expr("sum(quantity) AS total_quantity"),
        )
        .orderBy(
            F.desc("together_sale_count"), F.desc("total_quantity"), "product_name"
        )
        .limit(k)
    )


def co_purchase_pairs(
    spark: SparkSession, source: Source, *, text: str = DEFAULT_SEARCH_TEXT, k: int = 3
) -> DataFrame:
    """Return the `k` barcodes that co-occur most often with lines matching `text`, counted per matching line.

    A line pairs with every other matching line in its sale, so counting matches per sale is enough.
    """
    tables = open_tables(spark, source)
    is_match = matches("product_name", strip_or_default(text, DEFAULT_SEARCH_TEXT))
    lines = tables.sale_detail.select("sale_id", "barcode_number")
    matched_lines = lookup_join(
        lines, tables.product_names.where(is_match), "barcode_number", "left_semi"
    )
    return (
        lines.join(
            matched_lines.groupBy("sale_id").agg(F.count("*").alias("matches")),
            "sale_id",
        )
        .groupBy("barcode_number")
        .agg(F.sum("matches").alias("matches"), F.count("*").alias("lines"))
        .join(tables.product_names, "barcode_number")
        .withColumn(
            "co_purchase_count",
            F.col("matches") - is_match.cast("int") * F.col("lines"),
        )
        .where("co_purchase_count > 0")
        .select("barcode_number", "product_name", "co_purchase_count")
        .orderBy(F.desc("co_purchase_count"), "barcode_number")
        .limit(k)
    )


def bought_together_all(
    spark: SparkSession, source: Source, *, k: int = 3
) -> DataFrame:
    """For every product name, return the `k` other names that co-occur with it in the most sales."""
    tables = open_tables(spark, source)
    barcodes_by_name = tables.product.groupBy("product_name").agg(
        F.collect_list("barcode_number").alias("barcodes")
    )
    items = assign_item_ids(barcodes_by_name, ["product_name"])
    barcode_to_item = items.selectExpr("explode(barcodes) AS barcode_number", "item")
    lines = (
        repartition_by_sale(
            lookup_join(tables.sale_detail, barcode_to_item, "barcode_number", "inner"),
            tables.sale_detail,
        )
        .groupBy("sale_id", "item")
        .agg(F.sum("quantity").alias("units"))
    )
    baskets = build_baskets(lines)
    candidate_pairs = count_pairs(
        baskets.ordinary, baskets.wide, min_count=2
    ).selectExpr(
        "stack(2, item_a, item_b, units_b, item_b, item_a, units_a) AS (item, other, units)",
        "pair_count",
    )
    if baskets.wide is not None:
        candidate_pairs = (
            candidate_pairs.unionByName(
                _wide_basket_candidates(explode_baskets(baskets.wide), k)
            )
            .groupBy("item", "other")
            .agg(F.expr("max(units) AS units"), F.expr("max(pair_count) AS pair_count"))
        )
    return (
        top_k_per_group(
            candidate_pairs,
            "ranking",
            ["item"],
            [F.desc("pair_count"), F.desc("units"), "other"],
            k,
        )
        .join(items, "item")
        .join(items.selectExpr("item AS other", "product_name AS other_name"), "other")
        .selectExpr(
            "product_name",
            "ranking",
            "other_name",
            "pair_count AS together_sale_count",
            "units AS total_quantity",
        )
    )


def _wide_basket_candidates(wide_lines: DataFrame, k: int) -> DataFrame:
    """Return the candidate pairs that could reach the top `k` from a single wide basket.

    Only the basket's top `k + 1` lines by units qualify: any other line is outranked by at least `k` of them.
    """
    top_lines = top_k_per_group(
        wide_lines, "place", ["sale_id"], [F.desc("units"), "item"], k + 1
    )
    return (
        wide_lines.select("sale_id", "item")
        .join(top_lines.selectExpr("sale_id", "item AS other", "units"), "sale_id")
        .where("item <> other")
        .selectExpr("item", "other", "units", "1L AS pair_count")
    )
