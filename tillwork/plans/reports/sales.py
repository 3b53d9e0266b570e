"""Reports on sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.retail import line_amount
from tillwork.operators.sequencing import add_row_number, row_number_within
from tillwork.operators.skew import lookup_join, repartition_by_key, estimate_task_count
from tillwork.plans.reports.filters import only
from tillwork.sources.dataset import Source, open_tables


def sale_listing(spark: SparkSession, source: Source) -> DataFrame:
    """Return all sales as recorded, ordered by sale_id."""
    return open_tables(spark, source).sale.orderBy("sale_id")


def sale_line_report(
    spark: SparkSession, source: Source, *, sale_id: int | None = None
) -> DataFrame:
    """Return sale lines with subtotals, numbered by product name and optionally filtered by `sale_id`."""
    tables = open_tables(spark, source)
    lines = only(tables.sale_detail, "sale_id", sale_id)
    return lookup_join(lines, tables.product_names, "barcode_number", "inner").select(
        "sale_id",
        row_number_within(["sale_id"], ["product_name", "barcode_number"]).alias(
            "line_no"
        ),
        "product_name",
        "quantity",
        "unit_price",
        line_amount().alias("subtotal"),
    )


def sale_digest(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sale with its line count, line total and first product by barcode, to reconcile copies of the data."""
    tables = open_tables(spark, source)
    num_partitions = estimate_task_count(tables.sale_detail)
    line_stats = (
        repartition_by_key(tables.sale_detail, ["sale_id"], num_partitions)
        .groupBy("sale_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum(line_amount()).alias("line_total"),
            F.min("barcode_number").alias("first_barcode"),
        )
    )
    enriched_stats = lookup_join(
        line_stats,
        tables.product_names.toDF("first_barcode", "first_product"),
        "first_barcode",
    )
    return (
        repartition_by_key(tables.sale, ["sale_id"], num_partitions)
        .join(enriched_stats, "sale_id", "left")
        .select(
            *tables.sale.columns,
            "line_count",
            "line_total",
            "first_barcode",
            "first_product"
        )
        .fillna(0, ["line_count", "line_total"])
    )


def purchase_history(
    spark: SparkSession, source: Source, *, customer_id: int | None = None
) -> DataFrame:
    """Return each customer's purchases, numbered newest first and optionally filtered by `customer_id`."""
    sales = only(
        open_tables(spark, source).sale.where("customer_id IS NOT NULL"),
        "customer_id",
        customer_id,
    )
    history = add_row_number(
        sales, "history_no", ["customer_id"], [F.desc("sale_date"), F.desc("sale_id")]
    )
    report = history.select(
        "customer_id", "history_no", "sale_id", "store_id", "sale_date", "total_amount"
    )
    return report if customer_id is None else report.orderBy("history_no")
