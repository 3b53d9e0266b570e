"""Streaming checkout, receiving, registration and stock alert workflows over the request log.

Log files must arrive in request order, though duplicate requests may arrive at any time. A new request
that arrives after later ones fails the stream, since it can no longer be applied in order. Nothing from
that micro-batch is committed; restart the stream with `accept_late` to apply it out of order.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.errors import OutOfOrderRequestError
from tillwork.functions.retail import line_amount
from tillwork.model import INVENTORY_KEY
from tillwork.operators.desks import (
    RECEIVING_WORKFLOW,
    MEMBERSHIP_WORKFLOW,
    CHECKOUT_WORKFLOW,
    Workflow,
)
from tillwork.operators.ordering import REORDER_THRESHOLD
from tillwork.operators.receiving import DELIVERED_LINES
from tillwork.operators.skew import lookup_join
from tillwork.operators.stock import settle_movements
from tillwork.runtime import materialise
from tillwork.sources.dataset import DataSet, open_working_dataset
from tillwork.sources.requests import SALE, explode_entries
from tillwork.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    open_file_stream,
    run_stream,
)
from tillwork.tables import Change, Tables

STOCK_ALERTS = "stock_alerts"
WATCHED_STOCK = "watched_stock"
WATCHED_CARTS = "watched_carts"


def checkout_stream(
    spark: SparkSession,
    source: str,
    *,
    dataset: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Check out carts as they arrive, carrying stock, customers and points across micro-batches.

    Returns every inventory item with its checkout sales totals and remaining stock.
    """
    tables = _run_workflow_stream(
        spark, source, dataset, pace, "checkout_stream", CHECKOUT_WORKFLOW
    )
    posted_sales = (
        tables[CHECKOUT_WORKFLOW.outcome_table]
        .where("sale_id IS NOT NULL")
        .select("sale_id", "store_id")
    )
    # The lower bound on sale_id lets the scan skip historical sales files.
    min_sale_id = posted_sales.agg(F.min("sale_id")).first()[0]
    sales_totals = (
        tables.sale_detail.where(F.col("sale_id") >= F.lit(min_sale_id))
        .join(posted_sales, "sale_id")
        .groupBy(INVENTORY_KEY)
        .agg(
            F.count("*").alias("sale_count"),
            F.try_sum("quantity").alias("sold_units"),
            F.try_sum(line_amount()).alias("revenue"),
        )
    )
    return (
        tables.store_inventory.join(sales_totals, INVENTORY_KEY, "left")
        .select(*sales_totals.columns, "stock_quantity")
        .fillna(0, ["sale_count", "sold_units", "revenue"])
    )


def receive_orders_stream(
    spark: SparkSession,
    source: str,
    *,
    dataset: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Record deliveries as they arrive, at most once per order.

    Returns every delivered line with the resulting stock level, which is null if the product isn't stocked.
    """
    tables = _run_workflow_stream(
        spark, source, dataset, pace, "receive_orders_stream", RECEIVING_WORKFLOW
    )
    return tables[DELIVERED_LINES].select(
        "receipt_id",
        "barcode_number",
        "request_id",
        "order_id",
        "supplied_quantity",
        "stock_after",
    )


def registration_stream(
    spark: SparkSession,
    source: str,
    *,
    dataset: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update customer accounts from member and non-member registrations, and return all accounts."""
    tables = _run_workflow_stream(
        spark, source, dataset, pace, "registration_stream", MEMBERSHIP_WORKFLOW
    )
    return tables.accounts.select(
        "customer_id",
        "phone_number",
        "is_member",
        "member_name",
        "point",
        "is_non_member",
    )


def low_stock_alert_stream(
    spark: SparkSession,
    source: str,
    *,
    dataset: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    threshold: int = REORDER_THRESHOLD,
) -> DataFrame:
    """Emit `low` when a cart first reduces an item's stock to `threshold` or below, and `sold_out` at zero.

    The stream records no sales. It tracks stock in its own state table, initializing each item from the
    inventory the first time a cart reduces its stock. Returns all alerts.
    """
    alert_workflow = Workflow(
        (SALE,), WATCHED_CARTS, partial(_update_stock_alerts, threshold)
    )
    return _run_workflow_stream(
        spark, source, dataset, pace, "low_stock_alert_stream", alert_workflow
    )[STOCK_ALERTS]


def _run_workflow_stream(
    spark: SparkSession,
    source: str,
    dataset: str | None,
    pace: TriggerConfig,
    stream_name: str,
    workflow: Workflow,
) -> Tables:
    progress_key = f"{stream_name} applied up to"

    def process_batch(state: DataSet, batch: DataFrame) -> Change:
        tables = state.tables
        requests = materialise(workflow.open_requests(tables, batch))
        min_request_id, max_request_id = requests.agg(
            F.min("request_id"), F.max("request_id")
        ).first()
        if min_request_id is None:
            return (
                Change()
                if workflow.outcome_table in tables
                else workflow.operator(tables, requests)
            )
        last_applied_id = state.progress.get(progress_key, min_request_id)
        if min_request_id < last_applied_id and not pace.accept_late:
            raise OutOfOrderRequestError(
                f"request {min_request_id} has arrived after request {last_applied_id} was applied"
            )
        return workflow.operator(tables, requests) | Change(
            progress={progress_key: max(max_request_id, last_applied_id)}
        )

    target = open_working_dataset(spark, source, dataset)
    request_log = open_file_stream(spark, source, "request_log", pace).where(
        F.col("kind").isin(*workflow.kinds)
    )
    run_stream(target, stream_name, request_log, process_batch, pace)
    return target.tables


def _update_stock_alerts(threshold: int, tables: Tables, carts: DataFrame) -> Change:
    """Append a micro-batch's alerts and stock levels. Tracked stock only decreases, so the minimum is the latest."""
    entries = explode_entries(carts, "store_id", "requested_at").where(
        "quantity IS NOT NULL"
    )
    stock = tables.rows_for("store_inventory", entries.select(INVENTORY_KEY)).drop(
        "selling_price"
    )
    if WATCHED_STOCK in tables:
        stock_history_by_item = tables.rows_for(
            WATCHED_STOCK, entries.select(INVENTORY_KEY)
        ).groupBy(INVENTORY_KEY)
        stock = stock.join(
            stock_history_by_item.agg(F.min("stock_quantity").alias("latest")),
            INVENTORY_KEY,
            "left",
        )
        stock = stock.selectExpr(
            *INVENTORY_KEY, "coalesce(latest, stock_quantity) AS stock_quantity"
        )
    movements = lookup_join(
        entries.withColumn("units", -F.col("quantity")), stock, INVENTORY_KEY, "inner"
    )
    accepted_movements = materialise(settle_movements(movements).where("accepted"))
    low_stock_expr = f"IF(stock_after <= {threshold:d} AND stock_after + quantity > {threshold:d}, 'low', NULL)"
    alert_expr = f"explode(array({low_stock_expr}, IF(stock_after = 0, 'sold_out', NULL))) AS alert"
    alerts = accepted_movements.selectExpr(
        *INVENTORY_KEY, alert_expr, "request_id", "requested_at", "stock_after"
    )
    return Change(
        append={
            STOCK_ALERTS: alerts.where("alert IS NOT NULL"),
            WATCHED_STOCK: accepted_movements.groupBy(INVENTORY_KEY).agg(
                F.min("stock_after").alias("stock_quantity")
            ),
            WATCHED_CARTS: carts.select("request_id"),
        }
    )
