"""Reports on inventory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.ordering import REORDER_THRESHOLD, find_shelves_to_reorder
from tillwork.operators.sequencing import row_number_within
from tillwork.operators.skew import lookup_join
from tillwork.plans.reports.filters import only
from tillwork.sources.dataset import Source, open_tables
from tillwork.tables import Tables


def inventory_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return chain-wide inventory with store location and product name."""
    tables = open_tables(spark, source)
    return (
        _with_product_name(tables, tables.store_inventory)
        .join(tables.store, "store_id")
        .select(
            "store_id",
            "state",
            "city",
            "product_name",
            "stock_quantity",
            "selling_price",
        )
        .orderBy("store_id", "product_name")
    )


def inventory_by_store(
    spark: SparkSession, source: Source, *, store_id: int | None = None
) -> DataFrame:
    """Return each store's inventory, numbered by product name and optionally filtered by `store_id`."""
    tables = open_tables(spark, source)
    return _with_product_name(
        tables, only(tables.store_inventory, "store_id", store_id)
    ).select(
        "store_id",
        row_number_within(["store_id"], ["product_name", "barcode_number"]).alias(
            "line_no"
        ),
        "barcode_number",
        "product_name",
        "stock_quantity",
        "selling_price",
    )


def low_stock(
    spark: SparkSession, source: Source, *, threshold: int = REORDER_THRESHOLD
) -> DataFrame:
    """Return inventory rows with at most `threshold` units, lowest stock first, regardless of pending orders."""
    tables = open_tables(spark, source)
    return (
        _with_product_name(
            tables, tables.store_inventory.where(F.col("stock_quantity") <= threshold)
        )
        .join(tables.store, "store_id")
        .select("store_id", "city", "barcode_number", "product_name", "stock_quantity")
        .orderBy("stock_quantity", "store_id", "barcode_number")
    )


def reorder_candidates(
    spark: SparkSession, source: Source, *, threshold: int = REORDER_THRESHOLD
) -> DataFrame:
    """Return candidates for automatic reordering: low-stock inventory rows with no pending order."""
    tables = open_tables(spark, source)
    return (
        _with_product_name(tables, find_shelves_to_reorder(tables, threshold))
        .select("store_id", "barcode_number", "product_name", "stock_quantity")
        .orderBy("store_id", "stock_quantity", "barcode_number")
    )


def _with_product_name(tables: Tables, shelves: DataFrame) -> DataFrame:
    return lookup_join(shelves, tables.product_names, "barcode_number", "inner")
