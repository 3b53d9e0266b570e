"""Apply stock movements (first-come-first-served demand and deliveries) and compute the resulting inventory.

Stock is summed as wide decimals, since a single input quantity may use the full 64-bit range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwork.model import INVENTORY_KEY
from tillwork.operators.skew import SLICE_COLUMN, join_slices, split_hot_groups
from tillwork.runtime import materialise

MOVEMENT_ORDER = ["request_id", "line_no"]

_WIDE_DECIMAL = "decimal(38, 0)"
_SHELF_SLICE_KEY = [*INVENTORY_KEY, SLICE_COLUMN]

_STOCK_AFTER_MOVEMENT_SQL = "IF(stock + item.units >= 0, stock + item.units, stock)"

# Estimates the closing stock of a slice that opens with `stock`, from a previous pass that opened
# with `item.opening`. The estimate is exact if that pass's decisions still hold: lower stock rejects
# no accepted demand, and higher stock accepts no rejected one. Otherwise, stock is assumed to run
# out within the slice, making the closing stock independent of the opening stock.
_STOCK_AFTER_SLICE_SQL = """
    CASE WHEN stock <= item.opening THEN item.closing - least(item.opening - stock, item.lowest)
         WHEN stock - item.opening >= item.nearest_miss THEN item.closing
         ELSE item.closing + (stock - item.opening) END
"""


def settle_movements(movements: DataFrame) -> DataFrame:
    """Apply movements in order per inventory key, and add the columns accepted and stock_after.

    `movements` has the inventory key, its opening stock_quantity, a (request_id, line_no) unique per
    key, and units: positive for a delivery, negative for a demand. A demand is accepted only if it can
    be filled in full. A rejection doesn't block later demands, so this is not a running sum: with stock
    10 and demands 6, 6, 4, the first and third are accepted. stock_after is null on 64-bit overflow.
    """
    non_hot_rows, hot_rows = split_hot_groups(movements, INVENTORY_KEY, MOVEMENT_ORDER)
    settled = _settle_runs(non_hot_rows, INVENTORY_KEY, "stock_quantity")
    if hot_rows is not None:
        settled = settled.unionByName(_settle_hot_shelves(hot_rows))
    return settled.selectExpr(
        *movements.columns, "accepted", "try_cast(stock_after AS bigint) AS stock_after"
    )


def get_updated_inventory(settled: DataFrame) -> DataFrame:
    """Return updated inventory rows for keys with accepted movements. `settled` must include selling_price."""
    grouped = settled.where("accepted").groupBy(*INVENTORY_KEY, "selling_price")
    return grouped.agg(
        F.expr(
            f"BIGINT(min(stock_quantity) + sum(CAST(units AS {_WIDE_DECIMAL}))) AS stock_quantity"
        )
    )


def settle_uncontested(
    movements: DataFrame, group_cols: Sequence[str], opening_col: str
) -> DataFrame:
    """Settle each group's movements with running sums where possible. Adds `stock` and `contested`.

    A demand that exceeds the opening stock plus all earlier deliveries can never be filled. All others
    are accepted until the running balance first goes negative; movements from there on are contested.
    `stock` is the level before the movement, and is valid up to and including the first contested one.
    """
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*MOVEMENT_ORDER)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_supply = F.col(opening_col) + F.expr(
        f"sum(CAST(greatest(units, 0) AS {_WIDE_DECIMAL}))"
    ).over(running_window)
    return (
        movements.withColumn(
            "hoped",
            F.when(cumulative_supply + F.col("units") >= 0, F.col("units"))
            .otherwise(0)
            .cast(_WIDE_DECIMAL),
        )
        .withColumn(
            "left_over", F.col(opening_col) + F.sum("hoped").over(running_window)
        )
        .withColumn("stock", F.expr("left_over - hoped"))
        .withColumn("contested", F.bool_or(F.col("left_over") < 0).over(running_window))
        .drop("hoped", "left_over")
    )


def _settle_runs(
    movements: DataFrame, group_cols: Sequence[str], opening_col: str
) -> DataFrame:
    """Settle groups that each fit in one task. Only the contested movements are processed sequentially."""
    with_balances = settle_uncontested(movements, group_cols, opening_col)
    payload_cols = [
        column
        for column in movements.columns
        if column not in (*group_cols, *MOVEMENT_ORDER)
    ]
    contested_groups = (
        with_balances.where("contested")
        .groupBy(*group_cols)
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*MOVEMENT_ORDER, *payload_cols, "stock"))
            ).alias("items")
        )
        .withColumn("stock", F.expr("items[0].stock"))
    )
    folded = _fold_stock(
        contested_groups, group_cols, _STOCK_AFTER_MOVEMENT_SQL
    ).select(
        *group_cols,
        *(f"item.{name}" for name in (*MOVEMENT_ORDER, *payload_cols)),
        "stock",
    )
    return (
        with_balances.where("NOT contested")
        .drop("contested")
        .unionByName(folded)
        .selectExpr(
            "*",
            "stock + units >= 0 AS accepted",
            "IF(accepted, stock + units, stock) AS stock_after",
        )
        .drop("stock")
    )


def _fold_stock(
    groups: DataFrame, group_cols: Sequence[str], next_stock_sql: str
) -> DataFrame:
    """Explode rows with an `items` array and an initial `stock` into each `item` and the `stock` before it.

    `next_stock_sql` computes the stock after an item. Accumulating the stock levels copies the array
    at every step, so the items are folded across blocks first, and then within each block.
    """

    def fold_and_explode(
        rows: DataFrame, item_alias: str, update_sql: str
    ) -> DataFrame:
        next_level_sql = f"transform(slice(stocks, -1, 1), stock -> CAST({update_sql} AS {_WIDE_DECIMAL}))"
        levels_sql = f"aggregate(items, array(CAST(stock AS {_WIDE_DECIMAL})), (stocks, {item_alias}) -> concat(stocks, {next_level_sql}))"
        return rows.selectExpr(
            *group_cols,
            f"inline(arrays_zip(items, slice({levels_sql}, 1, size(items)))) AS ({item_alias}, stock)",
        )

    block_size_sql = "INT(16 + cbrt(size(items)))"
    blocks_sql = f"transform(sequence(1, size(items), {block_size_sql}), start -> slice(items, start, {block_size_sql}))"
    stock_after_block_sql = f"aggregate(block, stock, (stock, item) -> CAST({next_stock_sql} AS {_WIDE_DECIMAL}))"
    blocks = fold_and_explode(
        groups.withColumn("items", F.expr(blocks_sql)), "block", stock_after_block_sql
    )
    return fold_and_explode(
        blocks.withColumnRenamed("block", "items"), "item", next_stock_sql
    )


def _settle_hot_shelves(movements: DataFrame) -> DataFrame:
    """Settle sliced hot inventory keys by fixed-point iteration, processing all slices in parallel.

    A slice's opening stock is the previous slice's closing stock, which isn't known up front.
    Each slice is therefore settled from an estimate, the estimates are corrected from the results,
    and slices whose opening stock changed are recomputed. On convergence, every slice opens with
    its predecessor's true closing stock and the result is exact. Each iteration finalises at least
    one more slice per key; two or three iterations are usually enough.
    """

    def settle_slices(opening_stock: DataFrame) -> DataFrame:
        return _settle_runs(
            join_slices(
                movements,
                opening_stock.toDF(*_SHELF_SLICE_KEY, "opening"),
                INVENTORY_KEY,
            ),
            _SHELF_SLICE_KEY,
            "opening",
        )

    summaries = _summarise_slices(
        settle_slices(movements.select(*_SHELF_SLICE_KEY, "stock_quantity").distinct())
    )
    while True:
        slices = materialise(_propagate_opening_stock(summaries))
        stale_slices = slices.where("stock <> item.opening").select(
            *INVENTORY_KEY, f"item.{SLICE_COLUMN}", "stock"
        )
        if stale_slices.isEmpty():
            return settle_slices(
                slices.select(*INVENTORY_KEY, f"item.{SLICE_COLUMN}", "stock")
            ).drop(SLICE_COLUMN, "opening")
        summaries = (
            slices.where("stock = item.opening")
            .drop("stock")
            .unionByName(_summarise_slices(settle_slices(stale_slices)))
        )


def _summarise_slices(settled: DataFrame) -> DataFrame:
    """Aggregate settled movements to one row per slice, with summary statistics in the struct `item`."""
    summary_sql = f"""struct(
        {SLICE_COLUMN},
        CAST(min(opening) AS {_WIDE_DECIMAL}) AS opening,
        min(opening) + sum(CAST(IF(accepted, units, 0) AS {_WIDE_DECIMAL})) AS closing,
        min(stock_after) AS lowest,
        min(IF(accepted, NULL, -units - stock_after)) AS nearest_miss)"""
    return (
        settled.groupBy(*_SHELF_SLICE_KEY, "stock_quantity")
        .agg(F.expr(summary_sql).alias("item"))
        .drop(SLICE_COLUMN)
    )


def _propagate_opening_stock(summaries: DataFrame) -> DataFrame:
    """Add each slice's estimated opening `stock`. An inventory key has at most one slice per shuffle partition."""
    group_cols = [*INVENTORY_KEY, "stock_quantity"]
    slices_by_key = summaries.groupBy(group_cols).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    return _fold_stock(
        slices_by_key.withColumn("stock", F.col("stock_quantity")),
        group_cols,
        _STOCK_AFTER_SLICE_SQL,
    )
