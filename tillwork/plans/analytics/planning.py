"""Replenishment planning: reorder points and stock transfers between stores."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.clock import timestamp_literal
from tillwork.model import DEFAULT_NOW, INVENTORY_KEY
from tillwork.operators.frames import prune_history
from tillwork.operators.ordering import (
    REORDER_TARGET,
    REORDER_THRESHOLD,
    get_cheapest_offers,
    validate_reorder_target,
    find_shelves_to_reorder,
    with_lead_times,
)
from tillwork.operators.sequencing import running_total
from tillwork.operators.skew import lookup_join
from tillwork.runtime import materialise
from tillwork.sources.dataset import Source, open_tables

_MARKET_KEY = ["state", "city", "barcode_number"]


def reorder_points(
    spark: SparkSession, source: Source, *, days: int = 28, safety: float = 1.65
) -> DataFrame:
    """Compute a reorder point per store and product, as an alternative to one global threshold.

    The reorder point is the expected demand over the cheapest supplier's lead time, plus `safety`
    standard deviations, estimated from the last `days` days. It is null if the lead time is unknown.
    """
    tables = open_tables(spark, source)
    as_of_date = tables.latest_sale_day() or DEFAULT_NOW.date()
    recent_sales = tables.sale.where(
        F.col("sale_date")
        >= timestamp_literal(
            datetime.combine(as_of_date - timedelta(days - 1), time.min)
        )
    )
    recent_lines = prune_history(tables.sale_detail, recent_sales, "sale_id").join(
        recent_sales, "sale_id"
    )
    demand = (
        recent_lines.groupBy(*INVENTORY_KEY, F.to_date("sale_date"))
        .agg(F.expr("sum(quantity) AS units"))
        .groupBy(INVENTORY_KEY)
        .agg(
            F.expr(f"sum(units) / {days:d} AS daily_units"),
            F.expr(
                f"({days:d} * sum(pow(units, 2)) - pow(sum(units), 2)) / {days**2:d} AS daily_variance"
            ),
        )
    )
    lead_times = (
        with_lead_times(tables)
        .groupBy("supplier_id")
        .agg(F.expr("avg(lead_hours) / 24 AS lead_days"))
    )
    offers = materialise(
        get_cheapest_offers(tables).join(lead_times, "supplier_id", "left")
    )
    inventory = lookup_join(tables.store_inventory, offers, "barcode_number").join(
        demand, INVENTORY_KEY, "left"
    )
    return inventory.fillna(0, ["daily_units", "daily_variance"]).selectExpr(
        *INVENTORY_KEY,
        "stock_quantity",
        "supplier_id",
        "lead_days",
        "daily_units",
        f"daily_units * lead_days + {safety:f}D * sqrt(greatest(daily_variance, 0) * lead_days) AS reorder_point",
    )


def stock_transfers(
    spark: SparkSession,
    source: Source,
    *,
    threshold: int = REORDER_THRESHOLD,
    target: int = REORDER_TARGET,
) -> DataFrame:
    """Plan transfers that raise low stock to `target` from stores in the same city that hold more than that.

    The largest shortfalls are filled first, from the largest surpluses. Separate running totals turn
    shortfalls and surpluses into intervals, and each overlap between the two is a transfer. The range
    join is binned into blocks to avoid a cross join of all stores in a city.
    """
    validate_reorder_target(threshold, target)
    tables = open_tables(spark, source)
    overstocked = tables.store_inventory.where(F.col("stock_quantity") > target).drop(
        "selling_price"
    )
    imbalances = materialise(
        overstocked.unionByName(find_shelves_to_reorder(tables, threshold))
        .join(tables.store, "store_id")
        .selectExpr(*_MARKET_KEY, "store_id", f"stock_quantity - {target:d} AS surplus")
        .selectExpr("*", "surplus > 0 AS gives", "abs(surplus) AS units")
    )
    intervals = running_total(
        imbalances,
        "stop",
        "units",
        [*_MARKET_KEY, "gives"],
        [F.desc("units"), "store_id"],
    )
    market_shortfalls = (
        imbalances.where("NOT gives")
        .groupBy(_MARKET_KEY)
        .agg(F.expr("sum(units) AS needed"))
    )
    binned_intervals = materialise(
        lookup_join(intervals, market_shortfalls, _MARKET_KEY, "inner")
        .selectExpr(
            *_MARKET_KEY,
            "gives",
            "store_id",
            "stop - units AS start",
            "least(stop, needed) AS stop",
        )
        .where("start < stop")
        .selectExpr(
            "*",
            f"explode(sequence(start div {target:d}, (stop - 1) div {target:d})) AS block",
        )
    )
    return (
        binned_intervals.where("gives")
        .alias("giver")
        .join(
            binned_intervals.where("NOT gives").alias("taker"), [*_MARKET_KEY, "block"]
        )
        # Deduplicate overlaps that span two blocks by keeping only the block they start in.
        .where(f"greatest(giver.start, taker.start) div {target:d} = block")
        .selectExpr(
            "barcode_number",
            "giver.store_id AS from_store_id",
            "taker.store_id AS to_store_id",
            "least(giver.stop, taker.stop) - greatest(giver.start, taker.start) AS units",
        )
        .where("units > 0")
    )
