"""Replay mixed request types in order, so that each request sees the effects of all earlier ones.

Dependencies are acyclic: orders enable receipts, receipts replenish the inventory that carts
consume, completed sales and registrations create customers, and membership determines points. The
log can therefore be processed in a few set-based stages, with request ids defining the order.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.operators import accounts, checkout, ordering, receiving
from tillwork.operators.settlement import Settlement, settle_requests
from tillwork.operators.skew import lookup_join
from tillwork.runtime import run_concurrently, materialise
from tillwork.sources.requests import MEMBER, NON_MEMBER, ORDER, RECEIPT, SALE
from tillwork.tables import Change, Tables


def replay_requests(tables: Tables, requests: DataFrame) -> Change:
    """Return the combined `Change` for a batch of mixed requests."""
    order_change = ordering.place_orders(tables, _filter_by_kind(requests, ORDER))
    stock_requests = _nullify_future_order_ids(
        _filter_by_kind(requests, SALE, RECEIPT),
        order_change.append[ordering.ORDER_OUTCOMES],
    )
    order_lines, settlement = _settle_stock_requests(
        tables.after(order_change), materialise(stock_requests)
    )

    carts = _filter_by_kind(settlement.requests, SALE)
    receipts = _filter_by_kind(settlement.requests, RECEIPT)
    entries = checkout.get_cart_entry_outcomes(settlement.steps)
    registrations = _filter_by_kind(requests, MEMBER, NON_MEMBER).select(
        accounts.VISIT_COLUMNS
    )
    visits = checkout.filter_purchasing_carts_with_phone(carts, entries).unionByName(
        registrations
    )
    booking_tasks = {
        "sales": partial(checkout.book_sales, tables, carts, entries, visits),
        "receipts": partial(
            receiving.book_receipts, tables, order_lines, receipts, settlement.steps
        ),
    }
    (sale_change, resolved_visits), receipt_change = run_concurrently(
        tables.spark, booking_tasks
    ).values()
    registration_appends = {
        accounts.REGISTRATION_OUTCOMES: accounts.registration_outcomes(
            registrations, resolved_visits
        )
    }
    return (
        order_change
        | receipt_change
        | sale_change
        | settlement.stock_change
        | Change(append=registration_appends)
    )


def replay_stock(tables: Tables, requests: DataFrame) -> tuple[DataFrame, Change]:
    """Return the settled cart and delivery steps, and the change that updates stock and closes delivered orders."""
    order_lines, settlement = _settle_stock_requests(tables, requests)
    receipt_change = receiving.book_receipts(
        tables,
        order_lines,
        _filter_by_kind(settlement.requests, RECEIPT),
        settlement.steps,
    )
    return settlement.steps, receipt_change | settlement.stock_change


def _filter_by_kind(requests: DataFrame, *kinds: str) -> DataFrame:
    return requests.where(F.col("kind").isin(*kinds))


def _settle_stock_requests(
    tables: Tables, requests: DataFrame
) -> tuple[DataFrame, Settlement]:
    """Return the order lines that the receipts request, and the joint settlement of receipts and carts."""
    order_lines = receiving.get_requested_order_lines(
        tables, _filter_by_kind(requests, RECEIPT)
    )

    def build_steps(valid_requests: DataFrame) -> DataFrame:
        delivery_steps = receiving.delivery_steps(
            tables, order_lines, _filter_by_kind(valid_requests, RECEIPT)
        )
        return checkout.cart_steps(
            tables, _filter_by_kind(valid_requests, SALE)
        ).unionByName(delivery_steps)

    return order_lines, settle_requests(requests, build_steps)


def _nullify_future_order_ids(
    requests: DataFrame, order_outcomes: DataFrame
) -> DataFrame:
    """Set order_id to null where it references an order placed by a later request."""
    placed_orders = order_outcomes.where("order_id IS NOT NULL").selectExpr(
        "order_id", "request_id AS placed_by"
    )
    return (
        lookup_join(requests, placed_orders, "order_id")
        .withColumn("order_id", F.expr("IF(placed_by > request_id, NULL, order_id)"))
        .drop("placed_by")
    )
