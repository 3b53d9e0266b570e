"""Store rankings and comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.clock import opening_second, second_of_day
from tillwork.functions.text import matches, strip_or_default
from tillwork.operators.similarity import find_similar_sets
from tillwork.operators.skew import lookup_join
from tillwork.sources.dataset import Source, open_tables

TextPairs = Sequence[tuple[str, str]]

# Fallbacks for blank search terms: Coca-Cola and Pepsi.
DEFAULT_PRODUCT_A = "코카콜라"
DEFAULT_PRODUCT_B = "펩시콜라"

# Default search term pairs, ordered as (a, b) and (winner, loser) respectively.
DEFAULT_COMPARISON_PAIRS = (
    ("하늬콜라", "도란콜라"),
    ("도란콜라", "하늬콜라"),
    ("lite", "m_x"),
    ("", ""),
)
DEFAULT_HEAD_TO_HEAD_PAIRS = (("도란", "하늬콜라"), ("펩시", "코카콜라"))

_SECONDS_PER_DAY = 24 * 60 * 60


def top_stores(spark: SparkSession, source: Source, *, k: int = 5) -> DataFrame:
    """Return the top `k` stores by recorded revenue, with their sale counts."""
    tables = open_tables(spark, source)
    return (
        tables.sale.groupBy("store_id")
        .agg(
            F.sum("total_amount").alias("total_sales"), F.count("*").alias("sale_count")
        )
        .join(tables.store, "store_id")
        .select("store_id", "state", "city", "total_sales", "sale_count")
        .orderBy(F.desc("total_sales"), "store_id")
        .limit(k)
    )


def top_stores_revenue(spark: SparkSession, source: Source, *, k: int = 5) -> DataFrame:
    """Return only the store ID, city and revenue of the top `k` stores by revenue."""
    return top_stores(spark, source, k=k).select("store_id", "city", "total_sales")


def inventory_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return the value of each store's inventory at selling prices, highest first."""
    tables = open_tables(spark, source)
    return (
        tables.store_inventory.groupBy("store_id")
        .agg(F.expr("sum(stock_quantity * selling_price) AS inventory_value"))
        .join(tables.store, "store_id")
        .select("store_id", "state", "city", "inventory_value")
        .orderBy(F.desc("inventory_value"), "store_id")
    )


def stores_where_b_outsells_a(
    spark: SparkSession, source: Source, *, pairs: TextPairs = DEFAULT_COMPARISON_PAIRS
) -> DataFrame:
    """For each pair of search terms (a, b), count the stores that sold more units of b than of a."""
    winner_loser_pairs = [
        (strip_or_default(b, DEFAULT_PRODUCT_B), strip_or_default(a, DEFAULT_PRODUCT_A))
        for a, b in pairs
    ]
    store_counts = product_duel(spark, source, pairs=winner_loser_pairs)
    return store_counts.selectExpr(
        "loser AS product_a", "winner AS product_b", "store_count"
    )


def product_duel(
    spark: SparkSession,
    source: Source,
    *,
    pairs: TextPairs = DEFAULT_HEAD_TO_HEAD_PAIRS,
) -> DataFrame:
    """For each pair of search terms (winner, loser), count the stores where the winner sold more units.

    All pairs are evaluated in a single pass, over only the sale lines of products that match a term.
    """
    tables = open_tables(spark, source)
    search_terms = list(dict.fromkeys(term for pair in pairs for term in pair))
    match_flags = F.array(*(matches("product_name", term) for term in search_terms))
    matched_products = tables.product.select(
        "barcode_number", match_flags.alias("flags")
    ).where("array_contains(flags, true)")
    units_per_store = (
        lookup_join(tables.sale_detail, matched_products, "barcode_number", "inner")
        .join(tables.sale, "sale_id")
        .groupBy("store_id")
        .agg(
            *(
                F.expr(f"sum(IF(flags[{i}], quantity, 0)) AS units_{i}")
                for i in range(len(search_terms))
            )
        )
    )
    result_structs = (
        F.struct(
            F.lit(winner).alias("winner"),
            F.lit(loser).alias("loser"),
            F.expr(
                f"count_if(units_{search_terms.index(winner)} > units_{search_terms.index(loser)})"
            ).alias("store_count"),
        )
        for winner, loser in dict.fromkeys(map(tuple, pairs))
    )
    return units_per_store.agg(F.array(*result_structs).alias("verdicts")).selectExpr(
        "inline(verdicts)"
    )


def sales_outside_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales recorded while their store was closed, with the seconds elapsed since closing.

    Opening hours may span midnight, and equal open and close times mean always open. Stores whose
    hours aren't in `HH:MM` format are skipped.
    """
    tables = open_tables(spark, source)
    closed_periods = (
        tables.store.withColumns(
            {
                "opens": opening_second("open_time"),
                "closes": opening_second("close_time"),
            }
        )
        .selectExpr(
            "store_id",
            "closes",
            f"opens - closes + IF(closes > opens, {_SECONDS_PER_DAY}, 0) AS closed_for",
        )
        .where("closed_for > 0")
    )
    seconds_after_close = F.pmod(
        second_of_day("sale_date") - F.col("closes"), F.lit(_SECONDS_PER_DAY)
    )
    return (
        lookup_join(tables.sale, closed_periods, "store_id", "inner")
        .withColumn("seconds_after_close", seconds_after_close)
        .where("seconds_after_close < closed_for")
        .select(
            "sale_id", "store_id", "sale_date", "total_amount", "seconds_after_close"
        )
    )


def approx_similar_stores(
    spark: SparkSession, source: Source, *, min_percent: int = 70
) -> DataFrame:
    """Find pairs of stores with similar product assortments, for peer comparison.

    The reported values are exact, but about one in 200 pairs right at the threshold is missed.
    """
    inventory = open_tables(spark, source).store_inventory
    assortments = inventory.selectExpr("store_id AS owner", "barcode_number AS element")
    return find_similar_sets(assortments, min_percent).toDF(
        "store_a", "store_b", "shared_count", "similarity"
    )
