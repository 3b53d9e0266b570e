"""Workflow definitions that map request kinds to their operator and outcome table."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillwork.operators import accounts, checkout, ordering, receiving
from tillwork.operators.frames import union_all, filter_new_keys
from tillwork.runtime import materialise
from tillwork.sources import requests
from tillwork.tables import Change, Tables


def filter_unprocessed_requests(
    batch: DataFrame, tables: Tables, *outcome_tables: str
) -> DataFrame:
    """Drop requests that already have an outcome, making reruns and resends idempotent."""
    processed_ids = [
        tables[name].select("request_id") for name in outcome_tables if name in tables
    ]
    return (
        filter_new_keys(batch, union_all(processed_ids), "request_id")
        if processed_ids
        else batch
    )


class Workflow(NamedTuple):
    """A workflow definition, shared by its batch and streaming jobs."""

    kinds: tuple[str, ...]
    outcome_table: str
    operator: Callable[[Tables, DataFrame], Change]

    def open_requests(self, tables: Tables, request_log: DataFrame) -> DataFrame:
        """Return this workflow's requests in `request_log` that have no outcome yet."""
        return filter_unprocessed_requests(
            requests.extract_requests(request_log, *self.kinds),
            tables,
            self.outcome_table,
        )

    def handle(self, tables: Tables, request_log: DataFrame) -> Change:
        """Build the change that applies this workflow's open requests."""
        return self.operator(
            tables, materialise(self.open_requests(tables, request_log))
        )


CHECKOUT_WORKFLOW = Workflow(
    (requests.SALE,), checkout.CART_OUTCOMES, checkout.checkout
)
PURCHASING_WORKFLOW = Workflow(
    (requests.ORDER,), ordering.ORDER_OUTCOMES, ordering.place_orders
)
RECEIVING_WORKFLOW = Workflow(
    (requests.RECEIPT,), receiving.RECEIPT_OUTCOMES, receiving.receive
)
MEMBERSHIP_WORKFLOW = Workflow(
    (requests.MEMBER, requests.NON_MEMBER),
    accounts.REGISTRATION_OUTCOMES,
    accounts.register,
)
WORKFLOWS = (
    CHECKOUT_WORKFLOW,
    PURCHASING_WORKFLOW,
    RECEIVING_WORKFLOW,
    MEMBERSHIP_WORKFLOW,
)
ALL_REQUEST_KINDS = tuple(kind for workflow in WORKFLOWS for kind in workflow.kinds)


def get_all_open_requests(tables: Tables, request_log: DataFrame) -> DataFrame:
    """Return the requests in `request_log`, across all workflows, that have no outcome yet."""
    return filter_unprocessed_requests(
        requests.extract_requests(request_log, *ALL_REQUEST_KINDS),
        tables,
        *(workflow.outcome_table for workflow in WORKFLOWS)
    )
