"""Product recommendations for loyalty members."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.clock import timestamp_literal_sql
from tillwork.model import INVENTORY_KEY
from tillwork.operators.sequencing import assign_ids, row_number_within, top_k_per_group
from tillwork.operators.skew import lookup_join, with_match_flag
from tillwork.runtime import run_concurrently, materialise
from tillwork.sources.dataset import Source, open_tables

TRAINING_CUTOFF = datetime(2025, 6, 1)

_CUSTOMER_PRODUCT_KEY = ["customer_id", "barcode_number"]


def recommend_products(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
    k: int = 10,
) -> DataFrame:
    """Recommend to each member `k` products that they had not purchased before `cutoff`.

    Product ranges vary widely between small stores, so the store is the strongest predictor of the
    next purchase. Products are therefore ranked by popularity at the member's home store, where they
    have the most sale lines. A product scores 1 plus its share of that store's sale lines. Products
    never sold there fall back to their share of chain-wide sale lines.
    """
    tables = open_tables(spark, source)
    training_sales = tables.sale.where(f"sale_date < {timestamp_literal_sql(cutoff)}")
    sales = with_match_flag(
        training_sales, tables.member, "customer_id", "is_member"
    ).selectExpr(
        "sale_id", "store_id", "IF(is_member, customer_id, NULL) AS customer_id"
    )
    purchases = materialise(
        tables.sale_detail.join(sales, "sale_id")
        .groupBy("customer_id", *INVENTORY_KEY)
        .count()
    )
    member_purchases = purchases.where("customer_id IS NOT NULL")
    purchased_products, home_stores, store_ranking, chain_ranking = run_concurrently(
        spark,
        {
            "bought": lambda: materialise(
                member_purchases.select(_CUSTOMER_PRODUCT_KEY).distinct()
            ),
            "homes": lambda: materialise(_find_home_stores(member_purchases)),
            "by store": lambda: materialise(_rank_products_by_store(purchases)),
            "by chain": lambda: _rank_products_chain_wide(purchases),
        },
    ).values()
    store_recs = materialise(
        _recommend_unpurchased(home_stores, purchased_products, store_ranking, k)
    )
    fallback_members = home_stores.drop("store_id").join(
        store_recs.where(F.col("ranking") == k), "customer_id", "left_anti"
    )
    partial_recs = store_recs.join(fallback_members, "customer_id", "left_semi")
    excluded_products = purchased_products.join(
        fallback_members, "customer_id", "left_semi"
    ).unionByName(partial_recs.select(_CUSTOMER_PRODUCT_KEY))
    chain_recs = _recommend_unpurchased(
        fallback_members, materialise(excluded_products), chain_ranking, k
    )
    return _select_top_recommendations(store_recs.unionByName(chain_recs), k)


def _find_home_stores(purchases: DataFrame) -> DataFrame:
    line_counts = purchases.groupBy("customer_id", "store_id").agg(
        F.expr("sum(count) AS lines")
    )
    return line_counts.groupBy("customer_id").agg(
        F.expr("max(struct(lines, store_id)).store_id AS store_id")
    )


def _rank_products_by_store(purchases: DataFrame) -> DataFrame:
    line_counts = purchases.groupBy(INVENTORY_KEY).agg(F.expr("sum(count) AS lines"))
    score = F.expr("1 + lines / sum(lines) OVER (PARTITION BY store_id) AS score")
    return line_counts.select(
        *INVENTORY_KEY,
        row_number_within(["store_id"], [F.desc("lines"), "barcode_number"]).alias(
            "place"
        ),
        score,
    )


def _rank_products_chain_wide(purchases: DataFrame) -> DataFrame:
    line_counts = purchases.groupBy("barcode_number").agg(F.expr("sum(count) AS lines"))
    ranking = assign_ids(line_counts, "place", [F.desc("lines"), "barcode_number"]).rows
    total_lines = ranking.agg(F.sum("lines")).first()[0] or 1
    return ranking.selectExpr(
        "barcode_number", "place", f"lines / {total_lines}D AS score"
    )


def _recommend_unpurchased(
    members: DataFrame, excluded_products: DataFrame, ranking: DataFrame, k: int
) -> DataFrame:
    """Return each member's top `k` products in `ranking`, skipping their `excluded_products`.

    The ranking is per store if the inputs have a store_id. For a member with n excluded products,
    only the first n + k ranks need to be considered.
    """
    excluded_counts = members.join(
        excluded_products.groupBy("customer_id").count(), "customer_id"
    )
    candidate_ranks = excluded_counts.selectExpr(
        *members.columns, f"explode(sequence(1L, count + {k:d})) AS place"
    )
    join_keys = [
        column for column in candidate_ranks.columns if column in ranking.columns
    ]
    return _select_top_recommendations(
        lookup_join(candidate_ranks, ranking, join_keys, "inner").join(
            excluded_products, _CUSTOMER_PRODUCT_KEY, "left_anti"
        ),
        k,
    )


def _select_top_recommendations(candidates: DataFrame, k: int) -> DataFrame:
    top_k = top_k_per_group(
        candidates, "ranking", ["customer_id"], [F.desc("score"), "barcode_number"], k
    )
    return top_k.select("customer_id", "ranking", "barcode_number", "score")
