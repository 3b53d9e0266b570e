"""Settle carts and deliveries against inventory, rejecting invalid requests without failing the batch.

Both are represented as *steps*, one per cart entry or delivered line, with these columns:

    request_id, line_no   The sort key. Delivered lines have line_no 0.
    store_id, barcode_number, stock_quantity, selling_price
                          The inventory row before the batch; the last two are null if there is none.
    quantity              The requested or delivered quantity; null if invalid.
    fault                 The reason the step cannot update stock; null if it can.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.model import MAX_BIGINT, INVENTORY_KEY
from tillwork.operators.skew import lookup_join, with_match_flag
from tillwork.operators.stock import get_updated_inventory, settle_movements
from tillwork.runtime import materialise
from tillwork.tables import Change

IS_DELIVERY = "line_no = 0"

# A step's contribution to its request's total: units for a receipt, KRW for a sale. Null on 64-bit overflow.
_STEP_AMOUNT_SQL = f"CASE WHEN {IS_DELIVERY} THEN quantity WHEN accepted THEN try_multiply(quantity, selling_price) ELSE 0 END"
# No request has enough entries for amounts up to this limit to overflow a 64-bit sum.
_MAX_SAFE_AMOUNT = 2**32


class Settlement(NamedTuple):
    """The requests with a too_large flag, and the materialised `settle_steps` output for the unflagged ones."""

    requests: DataFrame
    steps: DataFrame

    @property
    def stock_change(self) -> Change:
        """The change that updates the stock of the affected inventory rows."""
        return Change(patch={"store_inventory": get_updated_inventory(self.steps)})


def settle_steps(steps: DataFrame) -> DataFrame:
    """Add units, accepted and stock_after as defined by `settle_movements`; null for steps with a fault."""
    materialised_steps = materialise(steps)
    movements = materialised_steps.where("fault IS NULL").selectExpr(
        "*", f"IF({IS_DELIVERY}, quantity, -quantity) AS units"
    )
    return settle_movements(movements).unionByName(
        materialised_steps.where("fault IS NOT NULL"), allowMissingColumns=True
    )


def settle_requests(
    requests: DataFrame, build_steps: Callable[[DataFrame], DataFrame]
) -> Settlement:
    """Settle the steps that `build_steps` derives from the requests.

    A request is flagged too_large if its total or the resulting stock overflows 64 bits. It then
    has no effect, which affects later requests in the same store. The batch is therefore settled
    again without the flagged requests, until no overflow remains. A typical batch takes one pass.
    """
    requests = requests.withColumn("too_large", F.lit(False))
    while True:
        steps = materialise(settle_steps(build_steps(requests.where("NOT too_large"))))
        step_amounts = steps.selectExpr(
            "*",
            f"{_STEP_AMOUNT_SQL} AS figure",
            "accepted AND stock_after IS NULL AS overfull",
        )
        if step_amounts.where(
            f"figure IS NULL OR figure > {_MAX_SAFE_AMOUNT} OR overfull"
        ).isEmpty():
            return Settlement(requests, steps)
        rejected_ids = materialise(_find_definite_overflows(step_amounts))
        if rejected_ids.isEmpty():
            return Settlement(requests, steps)
        flagged = with_match_flag(requests, rejected_ids, "request_id", "refused")
        requests = materialise(
            flagged.withColumn("too_large", F.expr("too_large OR refused")).drop(
                "refused"
            )
        )


def _find_definite_overflows(step_amounts: DataFrame) -> DataFrame:
    """Return the ids of each store's first overflowing request and of deliveries that overflow regardless of earlier requests."""
    total_demand = (
        step_amounts.where("units < 0")
        .groupBy(INVENTORY_KEY)
        .agg(F.expr("sum(CAST(quantity AS decimal(20))) AS demanded"))
    )
    min_stock_after_sql = "greatest(stock_quantity - coalesce(demanded, 0), 0) + units"
    request_flags = (
        lookup_join(step_amounts, total_demand, INVENTORY_KEY)
        .groupBy("store_id", "request_id")
        .agg(
            F.expr(f"any({IS_DELIVERY}) AS delivers"),
            F.expr(
                f"any(figure IS NULL) OR sum(CAST(figure AS decimal(20))) > {MAX_BIGINT} AS huge"
            ),
            F.expr("any(overfull) AS overfull"),
            F.expr(f"any({min_stock_after_sql} > {MAX_BIGINT}) AS always_overfull"),
        )
    )
    overflowing = materialise(request_flags.where("huge OR overfull"))
    first_per_store = (
        overflowing.groupBy("store_id")
        .agg(F.min("request_id").alias("request_id"))
        .drop("store_id")
    )
    return first_per_store.union(
        overflowing.where("delivers AND (huge OR always_overfull)").select("request_id")
    ).distinct()
