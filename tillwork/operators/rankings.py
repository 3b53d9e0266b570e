"""Shared aggregation and ranking logic for best-selling products."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.retail import line_amount
from tillwork.operators.sequencing import top_k_per_group
from tillwork.operators.skew import lookup_join
from tillwork.tables import Tables


def aggregate_sales_by_barcode(tables: Tables, store_column: str) -> DataFrame:
    """Aggregate total_quantity and total_sales, at the prices paid, by barcode and a column of the store table."""
    sales = tables.sale.select("sale_id", "store_id")
    if store_column != "store_id":
        sales = lookup_join(
            sales, tables.store.select("store_id", store_column), "store_id", "inner"
        )
    return (
        tables.sale_detail.join(sales, "sale_id")
        .groupBy(store_column, "barcode_number")
        .agg(
            F.sum("quantity").alias("total_quantity"),
            F.sum(line_amount()).alias("total_sales"),
        )
    )


def rank_product_names(sales: DataFrame, group_by: Sequence[str], k: int) -> DataFrame:
    """Aggregate barcodes that share a product_name, and return the top `k` per group with their ranking."""
    sales_by_name = sales.groupBy(*group_by, "product_name").agg(
        F.expr("sum(total_quantity) AS total_quantity"),
        F.expr("sum(total_sales) AS total_sales"),
    )
    order_by = [F.desc("total_quantity"), F.desc("total_sales"), "product_name"]
    return top_k_per_group(sales_by_name, "ranking", group_by, order_by, k)
