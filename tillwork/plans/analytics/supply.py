"""Supply chain analytics: supplier performance, stock history, ageing and days of cover."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork.model import DEFAULT_NOW, INVENTORY_KEY
from tillwork.operators.ordering import with_lead_times, with_pending_units
from tillwork.operators.sequencing import add_row_number, running_total
from tillwork.operators.skew import lookup_join
from tillwork.sources.dataset import Source, open_tables


def supplier_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise order volume, fill rate and lead time per supplier.

    Unit counts cover received orders only. fill_rate caps each line at its ordered quantity, and
    mean_lead_hours excludes receipts dated before their order.
    """
    tables = open_tables(spark, source)
    order_stats = (
        with_lead_times(tables)
        .groupBy("supplier_id")
        .agg(
            F.expr("count(*) AS order_count"),
            F.expr("count_if(first_supplied_at IS NULL) AS pending_count"),
            F.expr("avg(lead_hours) AS mean_lead_hours"),
        )
    )
    supplied_quantities = tables.receipt_lines.groupBy(
        "order_id", "barcode_number"
    ).agg(F.expr("sum(supplied_quantity) AS supplied"))
    line_stats = (
        tables.order_lines.join(
            tables.supply_record.select("order_id").distinct(), "order_id", "left_semi"
        )
        .join(supplied_quantities, ["order_id", "barcode_number"], "left")
        .fillna(0, "supplied")
        .groupBy("supplier_id")
        .agg(
            F.expr("sum(order_quantity) AS ordered_units"),
            F.expr("sum(supplied) AS supplied_units"),
            F.expr("count_if(supplied < order_quantity) AS short_lines"),
            F.expr(
                "try_divide(sum(least(supplied, order_quantity)), sum(order_quantity)) AS fill_rate"
            ),
        )
    )
    count_cols = [
        "order_count",
        "pending_count",
        "ordered_units",
        "supplied_units",
        "short_lines",
    ]
    return (
        tables.supplier.join(order_stats, "supplier_id", "left")
        .join(line_stats, "supplier_id", "left")
        .select("supplier_id", *count_cols, "fill_rate", "mean_lead_hours")
        .fillna(0, count_cols)
    )


def stock_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily movements and closing stock per store and product, working backwards from current stock.

    A negative closing_stock indicates unrecorded movements.
    """
    tables = open_tables(spark, source)
    sold = tables.sale_lines.selectExpr(
        *INVENTORY_KEY,
        "to_date(sale_date) AS movement_day",
        "quantity AS sold",
        "0L AS received",
    )
    order_stores = tables.purchase_order.select("order_id", "store_id")
    received = lookup_join(
        tables.receipt_lines, order_stores, "order_id", "inner"
    ).selectExpr(
        *INVENTORY_KEY,
        "to_date(supplied_at) AS movement_day",
        "0L AS sold",
        "supplied_quantity AS received",
    )
    # Aggregate by day first, so even a hot key has only one row per day in the window.
    daily_movements = (
        sold.unionByName(received)
        .groupBy(*INVENTORY_KEY, "movement_day")
        .agg(
            F.expr("sum(sold) AS sold_units"), F.expr("sum(received) AS received_units")
        )
    )
    later_days_window = (
        Window.partitionBy(INVENTORY_KEY)
        .orderBy(F.desc("movement_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_net_outflow = F.coalesce(
        F.expr("sum(sold_units - received_units)").over(later_days_window), F.lit(0)
    )
    return (
        daily_movements.withColumn("gone_since", later_net_outflow)
        .join(tables.store_inventory, INVENTORY_KEY)
        .selectExpr(
            *daily_movements.columns, "stock_quantity + gone_since AS closing_stock"
        )
    )


def days_of_cover(spark: SparkSession, source: Source, *, days: int = 28) -> DataFrame:
    """Estimate how many days stock and pending orders will last, per store and product.

    The sales rate is taken over the `days` days up to the chain's latest sale. cover_days is null
    for products with no sales in that period.
    """
    tables = open_tables(spark, source)
    is_recent = (
        F.datediff(F.lit(tables.latest_sale_day()), F.to_date("sale_date")) < days
    )
    sales_stats = tables.sale_lines.groupBy(INVENTORY_KEY).agg(
        F.sum(F.when(is_recent, F.col("quantity"))).alias("recent_units"),
        F.max("sale_date").alias("last_sold_at"),
    )
    return (
        with_pending_units(
            tables.store_inventory.join(sales_stats, INVENTORY_KEY, "left"), tables
        )
        .fillna(0, "recent_units")
        .selectExpr(
            *INVENTORY_KEY,
            "stock_quantity",
            "pending_units",
            "recent_units",
            f"try_divide((DOUBLE(stock_quantity) + pending_units) * {days:d}, recent_units) AS cover_days",
            "last_sold_at",
        )
    )


def stock_ageing(
    spark: SparkSession, source: Source, *, today: date = DEFAULT_NOW.date()
) -> DataFrame:
    """Allocate current stock to delivery lots, and report the age and value of each lot.

    Stock is assumed to sell FIFO, so lots are numbered from the newest delivery. Stock not matched to
    any delivery forms a final lot with a null receipt and age.
    """
    tables = open_tables(spark, source)
    in_stock = tables.store_inventory.where("stock_quantity > 0")
    deliveries = lookup_join(
        tables.receipt_lines,
        tables.purchase_order.select("order_id", "store_id"),
        "order_id",
        "inner",
    )
    lots = (
        lookup_join(deliveries, in_stock, INVENTORY_KEY, "inner")
        .selectExpr(
            *in_stock.columns, "supplied_quantity AS units", "receipt_id", "supplied_at"
        )
        .unionByName(
            in_stock.selectExpr("*", "stock_quantity AS units"),
            allowMissingColumns=True,
        )
    )
    newest_first = [F.desc_nulls_last("supplied_at"), F.desc("receipt_id")]
    remaining_lots = (
        running_total(
            lots,
            "reached",
            F.col("units").cast("decimal(20)"),
            INVENTORY_KEY,
            newest_first,
        )
        .where("reached - units < stock_quantity")
        .withColumn(
            "units", F.expr("BIGINT(least(units, stock_quantity - reached + units))")
        )
        .drop("reached", "stock_quantity")
    )
    return add_row_number(remaining_lots, "lot_no", INVENTORY_KEY, newest_first).select(
        *INVENTORY_KEY,
        "lot_no",
        "receipt_id",
        F.col("units").alias("remaining_units"),
        F.datediff(F.lit(today), F.to_date("supplied_at"))
        .cast("bigint")
        .alias("age_days"),
        F.expr("units * selling_price AS stock_value"),
    )
