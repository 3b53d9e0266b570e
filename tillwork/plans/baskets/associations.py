"""Association rules, frequent pairs and frequent itemsets across the chain's baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.baskets import (
    build_barcode_baskets,
    find_frequent_pairs,
    drop_rare_items,
)
from tillwork.operators.itemsets import frequent_itemsets
from tillwork.sources.dataset import Source, open_tables


def basket_pair_rules(
    spark: SparkSession, source: Source, *, min_baskets: int = 5
) -> DataFrame:
    """Compute support, confidence and lift, in both directions, for pairs in at least `min_baskets` baskets."""
    items, baskets = build_barcode_baskets(open_tables(spark, source).sale_detail)
    return (
        find_frequent_pairs(items, baskets, min_baskets)
        .selectExpr(
            """stack(2, barcode_number_a, barcode_number_b, basket_count_a,
                        barcode_number_b, barcode_number_a, basket_count_b)
               AS (antecedent, consequent, antecedent_count)""",
            "pair_count",
            f"pair_count * {baskets.basket_count}D / (DOUBLE(basket_count_a) * basket_count_b) AS lift",
        )
        .selectExpr(
            "antecedent",
            "consequent",
            "pair_count",
            f"pair_count / {baskets.basket_count}D AS support",
            "pair_count / antecedent_count AS confidence",
            "lift",
        )
    )


def approx_heavy_pairs(
    spark: SparkSession, source: Source, *, one_in: int = 5000
) -> DataFrame:
    """Find the heavy-hitter pairs that account for at least 1 / `one_in` of all pair occurrences.

    Few products are frequent enough to be part of such a pair. Once the rest are pruned, exact
    counting costs no more than a sketch would, so the returned counts are exact.
    """
    items, baskets = build_barcode_baskets(open_tables(spark, source).sale_detail)
    return find_frequent_pairs(
        items, baskets, _min_support_count(baskets.pair_count, one_in)
    ).selectExpr(
        "least(barcode_number_a, barcode_number_b) AS barcode_a",
        "greatest(barcode_number_a, barcode_number_b) AS barcode_b",
        "pair_count",
        f"{baskets.pair_count}L AS total_pairs",
    )


def frequent_baskets(
    spark: SparkSession, source: Source, *, min_baskets: int = 5, one_in: int = 5000
) -> DataFrame:
    """Find all itemsets, of any size, in at least `min_baskets` baskets and with support of at least 1 / `one_in`."""
    items, baskets = build_barcode_baskets(open_tables(spark, source).sale_detail)
    min_count = max(min_baskets, _min_support_count(baskets.basket_count, one_in))
    return (
        frequent_itemsets(drop_rare_items(items, baskets, min_count), min_count)
        .selectExpr("*", "explode(itemset) AS item")
        .join(items.select("item", "barcode_number"), "item")
        .groupBy("itemset", "basket_count")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(barcode_number)), ',') AS barcodes"
            ),
            F.expr("count(*) AS set_size"),
        )
        .selectExpr(
            "barcodes",
            "set_size",
            "basket_count",
            f"basket_count / {baskets.basket_count}D AS support",
        )
    )


def _min_support_count(total: int, one_in: int) -> int:
    """Return `total / one_in` rounded up, with a minimum of 1."""
    return max(-(-total // one_in), 1)
