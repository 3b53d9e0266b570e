"""Weighted PageRank on the item co-occurrence graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.operators.baskets import Baskets, count_pairs
from tillwork.operators.skew import lookup_join
from tillwork.runtime import materialise

# Spark re-plans a query after every shuffle, so truncate the lineage after this many iterations.
_CHECKPOINT_INTERVAL = 5


def page_rank(baskets: Baskets, iterations: int, damping: float) -> DataFrame:
    """Return item, total_weight and PageRank score for every item that co-occurs with another.

    The edge weight between two items is the number of baskets containing both. Ordinary baskets are
    aggregated into edge weights once, so iterations never rescan their lines. Each wide basket is treated
    as a hyperedge instead: every item in it receives the sum of the other items' weight-normalised scores.
    """
    graph = materialise(_build_item_graph(baskets))
    item_count = max(graph.count(), 1)
    scores = graph.select("item", "total_weight", F.lit(1 / item_count).alias("score"))
    score_expr = ((1 - damping) / item_count + damping * F.sum("flow")).alias("score")
    for iteration in range(1, iterations + 1):
        normalised_scores = scores.selectExpr("item", "score / total_weight AS share")
        contributions = _edge_contributions(graph, normalised_scores)
        if baskets.wide is not None:
            contributions = contributions.unionByName(
                _wide_basket_contributions(baskets.wide, normalised_scores)
            )
        # Edge weights are symmetric, so an item's incoming weights sum to its total_weight.
        scores = contributions.groupBy("item").agg(
            F.expr("sum(weight) AS total_weight"), score_expr
        )
        if baskets.wide is not None or iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialise(scores)
    return scores


def _build_item_graph(baskets: Baskets) -> DataFrame:
    """Return each item's total_weight and its adjacency list from ordinary baskets, with one edge per neighbour."""
    weights = count_pairs(baskets.ordinary).selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (item, neighbour)",
        "pair_count AS weight",
    )
    if baskets.wide is not None:
        wide_weights = baskets.wide.selectExpr(
            "explode(items) AS item", "size - 1L AS weight"
        )
        weights = weights.unionByName(wide_weights, allowMissingColumns=True)
    return weights.groupBy("item").agg(
        F.expr("sum(weight) AS total_weight"),
        F.expr(
            "collect_list(struct(neighbour, weight)) FILTER (WHERE neighbour IS NOT NULL) AS edges"
        ),
    )


def _edge_contributions(graph: DataFrame, normalised_scores: DataFrame) -> DataFrame:
    # The scores are already partitioned by item, so a sort-merge join avoids the extra stage a broadcast needs.
    edges = graph.join(normalised_scores.hint("merge"), "item").selectExpr(
        "share", "inline(edges)"
    )
    return edges.selectExpr("neighbour AS item", "weight", "share * weight AS flow")


def _wide_basket_contributions(
    wide_baskets: DataFrame, normalised_scores: DataFrame
) -> DataFrame:
    lines = wide_baskets.selectExpr(
        "sale_id", "explode(items) AS item", "size - 1L AS weight"
    )
    contribution_expr = "sum(share) OVER (PARTITION BY sale_id) - share"
    return lookup_join(lines, normalised_scores, "item", "inner").selectExpr(
        "item", "weight", f"{contribution_expr} AS flow"
    )
