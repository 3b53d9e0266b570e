"""Analysis of the co-purchase graph, in which an edge connects products that share baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.baskets import build_barcode_baskets, find_frequent_pairs
from tillwork.operators.centrality import page_rank
from tillwork.operators.graphs import connected_components
from tillwork.runtime import materialise
from tillwork.sources.dataset import Source, open_tables


def product_families(
    spark: SparkSession, source: Source, *, min_baskets: int = 3, one_in: int = 20
) -> DataFrame:
    """Group products into families for shelf placement, using connected components of the co-purchase graph.

    Two products have an edge if they share at least `min_baskets` baskets and the Jaccard similarity
    of their baskets is at least 1 / `one_in`. A family's ID is its smallest barcode.
    """
    tables = open_tables(spark, source)
    edges = materialise(
        find_frequent_pairs(*build_barcode_baskets(tables.sale_detail), min_baskets)
        .where(
            f"pair_count * {one_in:d} >= basket_count_a + basket_count_b - pair_count"
        )
        .selectExpr("barcode_number_a AS a", "barcode_number_b AS b")
    )
    components = connected_components(edges).toDF("barcode_number", "family_id")
    component_sizes = components.groupBy("family_id").agg(
        F.expr("count(*) AS family_size")
    )
    degrees = (
        edges.selectExpr("explode(array(a, b)) AS barcode_number")
        .groupBy("barcode_number")
        .count()
    )
    return (
        tables.product.join(
            components.join(component_sizes, "family_id"), "barcode_number", "left"
        )
        .join(degrees, "barcode_number", "left")
        .selectExpr(
            "barcode_number",
            "coalesce(family_id, barcode_number) AS family_id",
            "coalesce(family_size, 1) AS family_size",
            "coalesce(count, 0) AS link_count",
        )
    )


def product_centrality(
    spark: SparkSession, source: Source, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score products by PageRank on the co-purchase graph, to identify those that must stay in stock."""
    items, baskets = build_barcode_baskets(open_tables(spark, source).sale_detail)
    scores = page_rank(baskets, iterations, damping)
    return scores.join(items, "item").select("barcode_number", "total_weight", "score")
