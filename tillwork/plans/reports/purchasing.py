"""Reports on purchase orders and deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.ordering import filter_pending_orders
from tillwork.operators.sequencing import add_row_number, row_number_within
from tillwork.operators.skew import lookup_join
from tillwork.plans.reports.filters import only
from tillwork.sources.dataset import Source, open_tables
from tillwork.tables import Tables


def purchase_order_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order with its store and supplier, as one `Pending` row or one `Supplied` row per receipt."""
    tables = open_tables(spark, source)
    return (
        _with_supplier_name(tables, _with_city(tables, tables.purchase_order))
        .join(tables.supply_record.select("order_id", "receipt_id"), "order_id", "left")
        .withColumn(
            "supply_status", F.expr("IF(receipt_id IS NULL, 'Pending', 'Supplied')")
        )
        .orderBy("order_id", "receipt_id")
        .select(
            "order_id",
            "store_id",
            "city",
            "supplier_id",
            "supplier_name",
            "order_date",
            "supply_status",
        )
    )


def purchase_order_lines(
    spark: SparkSession, source: Source, *, order_id: int | None = None
) -> DataFrame:
    """Return purchase order lines, numbered by product name and optionally filtered by `order_id`."""
    tables = open_tables(spark, source)
    lines = only(tables.purchase_order_detail, "order_id", order_id)
    return lookup_join(lines, tables.product_names, "barcode_number", "inner").select(
        "order_id",
        row_number_within(["order_id"], ["product_name", "barcode_number"]).alias(
            "line_no"
        ),
        "barcode_number",
        "product_name",
        "order_quantity",
    )


def pending_orders(
    spark: SparkSession, source: Source, *, supplier_id: int | None = None
) -> DataFrame:
    """Return each supplier's undelivered orders, numbered oldest first and optionally filtered by `supplier_id`.

    Orders without lines are excluded. Raises `ValueError` if `supplier_id` is unknown.
    """
    tables = open_tables(spark, source)
    if (
        supplier_id is not None
        and only(tables.supplier, "supplier_id", supplier_id).isEmpty()
    ):
        raise ValueError(f"there is no supplier {supplier_id}")
    orders = (
        filter_pending_orders(
            only(tables.order_lines, "supplier_id", supplier_id), tables
        )
        .groupBy("order_id", "supplier_id", "store_id", "order_date")
        .agg(F.count("*").alias("item_count"))
    )
    numbered_orders = add_row_number(
        _with_city(tables, orders),
        "queue_no",
        ["supplier_id"],
        ["order_date", "order_id"],
    )
    report = numbered_orders.select(
        "supplier_id",
        "queue_no",
        "order_id",
        "store_id",
        "city",
        "order_date",
        "item_count",
    )
    return report if supplier_id is None else report.orderBy("queue_no")


def supply_record_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return all delivery receipts with their supplier name."""
    tables = open_tables(spark, source)
    return (
        _with_supplier_name(tables, tables.supply_record)
        .select("receipt_id", "order_id", "supplier_id", "supplier_name", "supplied_at")
        .orderBy("receipt_id")
    )


def _with_city(tables: Tables, df: DataFrame) -> DataFrame:
    return lookup_join(df, tables.store.select("store_id", "city"), "store_id", "inner")


def _with_supplier_name(tables: Tables, df: DataFrame) -> DataFrame:
    return lookup_join(
        df,
        tables.supplier.select("supplier_id", "supplier_name"),
        "supplier_id",
        "inner",
    )
