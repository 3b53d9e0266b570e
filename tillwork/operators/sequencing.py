"""Sequential ids, row numbers and running totals that avoid sorting all rows in a single task."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.operators.skew import SLICE_COLUMN, join_slices, split_hot_groups
from tillwork.runtime import materialise

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the position within a partition in this many low bits, and
# the partition id in the bits above them.
_POSITION_BITS = 33


class IdAssignment(NamedTuple):
    """Rows with their assigned ids, and the last id now in use."""

    rows: DataFrame
    last_id: int


def assign_ids(
    rows: DataFrame,
    id_col: str,
    order_by: SortOrder,
    after: int = 0,
    only: str = "true",
) -> IdAssignment:
    """Assign the consecutive ids `after + 1`, `after + 2`, ... in `order_by` order.

    Rows that fail the SQL condition `only` get a null id. `order_by` must define a total order for
    the ids to be deterministic. The rows are globally sorted and materialised, and each partition's
    ids are offset by the row count of the preceding partitions.
    """
    sorted_rows = materialise(
        rows.selectExpr("*", f"({only}) IS NOT TRUE AS unnumbered")
        .orderBy("unnumbered", *order_by)
        .withColumn(id_col, F.monotonically_increasing_id())
    )
    partition_id = F.expr(f"CAST(shiftright({id_col}, {_POSITION_BITS}) AS int)")
    partition_sizes = dict(
        sorted_rows.where("NOT unnumbered").groupBy(partition_id).count().collect()
    )
    offsets = list(
        accumulate(
            (
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0) + 1)
            ),
            initial=after,
        )
    )
    offset_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    position = F.expr(f"IF(unnumbered, NULL, {id_col} % {2**_POSITION_BITS} + 1)")
    numbered = sorted_rows.withColumn(
        id_col, F.get(offset_array, partition_id) + position
    )
    return IdAssignment(numbered.drop("unnumbered"), offsets[-1])


def running_total(
    rows: DataFrame,
    output_col: str,
    amount: Column | str,
    group_cols: Sequence[str],
    order_by: SortOrder,
) -> DataFrame:
    """Add `output_col`: the cumulative sum of `amount` per group in `order_by` order, including the current row.

    Groups may be of any size. A hot group is summed per slice, with each slice offset by the total
    of the preceding slices. The `group_cols` columns must not be null.
    """
    non_hot_rows, hot_rows = split_hot_groups(rows, group_cols, order_by)
    totals = non_hot_rows.withColumn(
        output_col, _cumulative_sum(amount, group_cols, order_by)
    )
    return (
        totals
        if hot_rows is None
        else totals.unionByName(
            running_total_over_slices(
                hot_rows, output_col, amount, group_cols, order_by
            )
        )
    )


def running_total_over_slices(
    sliced_rows: DataFrame,
    output_col: str,
    amount: Column | str,
    group_cols: Sequence[str],
    order_by: SortOrder,
) -> DataFrame:
    """Compute `running_total` for rows that `range_partition_groups` sliced by the same group and sort order."""
    slice_key = [*group_cols, SLICE_COLUMN]
    slice_offsets = (
        sliced_rows.groupBy(slice_key)
        .agg(F.sum(amount).alias("carried"))
        .withColumn(
            "carried",
            _cumulative_sum("carried", group_cols, [SLICE_COLUMN]) - F.col("carried"),
        )
    )
    totals = join_slices(sliced_rows, slice_offsets, group_cols).withColumn(
        output_col, F.col("carried") + _cumulative_sum(amount, slice_key, order_by)
    )
    return totals.drop("carried", SLICE_COLUMN)


def add_row_number(
    rows: DataFrame, output_col: str, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add a 1-based row number per group in `order_by` order. Groups may be of any size."""
    return running_total(rows, output_col, F.lit(1), group_cols, order_by)


def row_number_within(group_cols: Sequence[str], order_by: SortOrder) -> Column:
    """Return a 1-based row number expression, for groups with at most one row per catalog product."""
    return (
        F.row_number()
        .over(Window.partitionBy(*group_cols).orderBy(*order_by))
        .cast("bigint")
    )


def top_k_per_group(
    rows: DataFrame,
    rank_col: str,
    group_cols: Sequence[str],
    order_by: SortOrder,
    k: int,
) -> DataFrame:
    """Return the top `k` rows of each group, with their rank in `rank_col`.

    The filter is applied directly to the row number, so Spark limits every group to `k` rows both
    before and after the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_rows = rows.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)
    return top_rows.withColumn(rank_col, F.col(rank_col).cast("bigint"))


def _cumulative_sum(
    values: Column | str, group_cols: Sequence[str], order_by: SortOrder
) -> Column:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return F.sum(values).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
