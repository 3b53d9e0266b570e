"""Best-selling products by store, city and state.

Sale lines are aggregated by area and barcode before product names are joined, so high-volume
stores and popular products don't skew later stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.rankings import rank_product_names, aggregate_sales_by_barcode
from tillwork.operators.sequencing import top_k_per_group
from tillwork.sources.dataset import Source, open_tables
from tillwork.tables import Tables


def top_products_by_store(
    spark: SparkSession, source: Source, *, k: int = 20
) -> DataFrame:
    """Return the top `k` product names per store, ranked by units sold and then revenue."""
    tables = open_tables(spark, source)
    return (
        _rank_top_product_names(tables, "store_id", k)
        .join(tables.store, "store_id")
        .select(
            "store_id",
            "city",
            "ranking",
            "product_name",
            "total_quantity",
            "total_sales",
        )
        .orderBy("store_id", "ranking")
    )


def top_products_by_state(
    spark: SparkSession, source: Source, *, k: int = 20
) -> DataFrame:
    """Return the top `k` product names per state, ranked by units sold and then revenue."""
    return (
        _rank_top_product_names(open_tables(spark, source), "state", k)
        .select("state", "ranking", "product_name", "total_quantity", "total_sales")
        .orderBy("state", "ranking")
    )


def top_barcodes_by_store(
    spark: SparkSession, source: Source, *, k: int = 20
) -> DataFrame:
    """Return the top `k` barcodes per store, ranked by units sold regardless of revenue."""
    return _rank_top_barcodes(
        open_tables(spark, source), "store_id", "rank_in_store", k
    )


def top_barcodes_by_city(
    spark: SparkSession, source: Source, *, k: int = 20
) -> DataFrame:
    """Return the top `k` barcodes per city name, ranked by units sold regardless of revenue."""
    return _rank_top_barcodes(open_tables(spark, source), "city", "rank_in_city", k)


def _rank_top_product_names(tables: Tables, area_col: str, k: int) -> DataFrame:
    # Each area has only one row per barcode here, so one shuffle can serve both aggregation by name and ranking.
    sales_with_names = (
        aggregate_sales_by_barcode(tables, area_col)
        .repartition(area_col)
        .join(tables.product_names, "barcode_number")
    )
    return rank_product_names(sales_with_names, [area_col], k)


def _rank_top_barcodes(
    tables: Tables, area_col: str, rank_col: str, k: int
) -> DataFrame:
    units_sold = aggregate_sales_by_barcode(tables, area_col).selectExpr(
        area_col, "barcode_number", "total_quantity AS total_qty"
    )
    return (
        top_k_per_group(
            units_sold, rank_col, [area_col], [F.desc("total_qty"), "barcode_number"], k
        )
        .join(tables.product_names, "barcode_number")
        .select(area_col, "barcode_number", "product_name", "total_qty", rank_col)
        .orderBy(area_col, rank_col)
    )
