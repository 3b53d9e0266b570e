"""Level-wise frequent itemset mining, using only joins and aggregations.

Unlike FP-growth, this never needs all baskets containing an item to fit in one task's memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.operators.baskets import (
    Baskets,
    count_pairs,
    explode_baskets,
    split_wide_baskets,
)
from tillwork.operators.frames import union_all
from tillwork.operators.skew import lookup_join
from tillwork.runtime import materialise


def frequent_itemsets(baskets: Baskets, min_count: int) -> DataFrame:
    """Return every itemset of two or more items that occurs in at least `min_count` baskets, with basket_count.

    A *projection* is a frequent itemset (the prefix) plus the later items of a basket that are known
    to be frequent extensions of it. Identical projections are merged into one weighted row. Numbering
    items by ascending frequency keeps projections short. Wide baskets are first pruned of items that
    are in no frequent pair, then split into chunks.
    """
    pairs = count_pairs(baskets.ordinary, baskets.wide, min_count).where(
        f"pair_count >= {min_count:d}"
    )
    level = materialise(
        pairs.selectExpr(
            "array(item_a) AS prefix", "item_b AS item", "pair_count AS basket_count"
        )
    )
    transactions = baskets.ordinary.selectExpr("items", "size AS own")
    if baskets.wide is not None:
        paired_items = level.selectExpr(
            "explode(array_append(prefix, item)) AS item"
        ).distinct()
        transactions = transactions.unionByName(
            split_wide_baskets(
                explode_baskets(baskets.wide).join(paired_items, "item", "left_semi")
            )
        )
    projections = transactions.selectExpr(
        "CAST(array() AS array<int>) AS prefix", "*", "1L AS weight"
    )
    levels = [level]
    while not level.isEmpty():
        extensions = level.groupBy("prefix").agg(
            F.expr("collect_list(item) AS extensions")
        )
        projections = materialise(
            lookup_join(
                _extend_prefixes(projections, keep=2),
                extensions.where("size(extensions) > 1"),
                "prefix",
                "inner",
            )
            .selectExpr(
                "prefix", "array_intersect(extensions, items) AS items", "weight"
            )
            .where("size(items) > 1")
            .groupBy("prefix", F.sort_array("items").alias("items"))
            .agg(F.expr("sum(weight) AS weight"))
        )
        level = materialise(
            _extend_prefixes(projections, keep=1)
            .selectExpr("prefix", "explode(items) AS item", "weight")
            .groupBy("prefix", "item")
            .agg(F.expr("sum(weight) AS basket_count"))
            .where(f"basket_count >= {min_count:d}")
        )
        levels.append(level)
    return union_all(levels).selectExpr(
        "array_append(prefix, item) AS itemset", "basket_count"
    )


def _extend_prefixes(projections: DataFrame, keep: int) -> DataFrame:
    """Emit one row per item that has at least `keep` items after it, with that item appended to the prefix.

    For a chunk of a wide basket, only the first `own` items are candidates.
    """
    candidate_count_sql = f"greatest(size(items) - {keep}, 0)"
    if "own" in projections.columns:
        candidate_count_sql = f"least({candidate_count_sql}, own)"
    return (
        projections.selectExpr(
            "*", f"posexplode(slice(items, 1, {candidate_count_sql})) AS (place, item)"
        )
        .withColumn("items", F.expr("slice(items, place + 2, size(items))"))
        .selectExpr("array_append(prefix, item) AS prefix", "items", "weight")
    )
