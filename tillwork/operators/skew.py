"""Mitigate data skew by spreading hot keys, such as the flagship store or a house account, across tasks.

Hot key detection only affects how work is distributed, never the results.
"""

import math
import re
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.runtime import materialise, session_settings, get_shuffle_partitions

# Session config for the row count that a key must exceed before it can be treated as hot.
HOT_KEY_ROWS_SETTING = "spark.tillwork.hotKeyRows"
HOT_KEY_ROWS = 100_000

# Session config for the target number of rows that one task groups or sorts.
TASK_ROWS_SETTING = "spark.tillwork.taskRows"
TASK_ROWS = 500_000

# File bytes a task may read per target row, when it has to keep all of its input in memory.
_READ_BYTES_PER_TASK_ROW = 32

# Approximate minimum size of a stored row. Used to skip detection on inputs too small to have a hot key.
_BYTES_PER_ROW = 10

# Salts hash to arbitrary tasks, so several per task are needed to balance the load.
_SALTS_PER_TASK = 16

# Plan nodes that are too expensive to recompute just to count keys.
_EXPENSIVE_PLAN_NODE = re.compile(
    r"^[ :+-]*(Join|Aggregate|Deduplicate|Window|Sort|\w+InArrow)\b", re.MULTILINE
)

SLICE_COLUMN = "slice_no"
_SALT_COLUMN = "salt"


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for file scans but far too high for joins."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the source tables that `rows` is computed from."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether `table` is within the session's broadcast threshold."""
    return (
        estimated_bytes(table) <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within `spark.sql.files.maxPartitionBytes`."""
    return estimated_bytes(rows) <= rows.sparkSession._jconf.filesMaxPartitionBytes()


def is_scan(rows: DataFrame) -> bool:
    """Return whether `rows` only scans, filters or projects stored data, and so is cheap to recompute."""
    return not _EXPENSIVE_PLAN_NODE.search(
        rows._jdf.queryExecution().analyzed().treeString()
    )


def estimate_task_count(table: DataFrame) -> int:
    """Estimate the tasks needed for a stored table. Skips the count if it has fewer bytes than the target rows per task."""
    rows_per_task = _get_rows_per_task(table.sparkSession)
    return (
        1
        if input_bytes(table) < rows_per_task
        else max(math.ceil(table.count() / rows_per_task), 1)
    )


def max_bytes_per_task(spark: SparkSession) -> int:
    """Return the file split size that one task can hold in memory, capped at `spark.sql.files.maxPartitionBytes`."""
    return min(
        _get_rows_per_task(spark) * _READ_BYTES_PER_TASK_ROW,
        spark._jconf.filesMaxPartitionBytes(),
    )


def limit_read_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file splits to `max_bytes_per_task`, or one row group if that is larger, for actions in this context.

    A task that shuffles to hundreds of partitions buffers all of its rows, and a map-side aggregation
    holds every key in memory. A default-sized split can contain tens of millions of narrow rows.
    """
    return session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(max_bytes_per_task(spark))}
    )


def repartition_by_key(
    rows: DataFrame, key: Sequence[str], min_partitions: int
) -> DataFrame:
    """Hash-partition by `key` into at least `min_partitions` partitions for an aggregation or join. No key may be hot.

    By default, Spark sizes tasks by compressed bytes and partially aggregates each input split first.
    For narrow rows with high-cardinality keys, that uses gigabytes of memory for little benefit.
    """
    if min_partitions == 1:
        return rows
    spark = rows.sparkSession
    return rows.repartition(
        max(
            min_partitions,
            min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)),
        ),
        *key,
    )


def hot_keys(rows: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Map the xxhash64 of each hot key to the number of average-sized partitions its rows would fill.

    A key is hot if it has more rows than the average shuffle partition, so there are fewer hot keys
    than partitions. Null is treated like any other key.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    threshold = _get_hot_key_threshold(rows)
    if estimated_bytes(rows) < threshold * _BYTES_PER_ROW:
        return {}
    # Keys at or below the threshold are aggregated into one row, so the same pass also yields the total.
    top_key_counts = (
        rows.groupBy(F.xxhash64(*key).alias("fingerprint"))
        .count()
        .groupBy(F.expr(f"IF(count > {threshold}, fingerprint, NULL)"))
        .agg(F.expr("sum(count) AS size"))
        .orderBy(F.desc("size"))
        .take(num_partitions)
    )
    avg_size = sum(size for _, size in top_key_counts) / num_partitions
    return {
        key_hash: math.ceil(size / avg_size)
        for key_hash, size in top_key_counts
        if key_hash is not None and size > avg_size
    }


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, whose keys may be heavily skewed, to a lookup `table` with one row per key.

    A small table is broadcast. Otherwise, if `rows` is a plain scan, its hot keys are detected from
    the key columns and salted in proportion to their size, and only their lookup rows are replicated.
    Other inputs are left to Spark's adaptive skew join, which uses shuffle statistics, so nothing is
    computed twice. `how` is inner, left, left_semi or left_anti.
    """
    key = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), key, how)
    hot = hot_keys(rows, key) if is_scan(rows) else {}
    if not hot:
        return rows.join(table, key, how)
    key_hash = F.xxhash64(*key)
    salt_counts = F.expr(
        f"map({', '.join(f'{hot_hash}L, {num_tasks * _SALTS_PER_TASK}' for hot_hash, num_tasks in hot.items())})"
    )
    num_salts = F.when(key_hash.isin(list(hot)), salt_counts[key_hash]).otherwise(1)
    # Derive the salt from the row's values, so a retried task sends the row to the same partition.
    salted = rows.withColumn(_SALT_COLUMN, F.pmod(F.hash(*rows.columns), num_salts))
    replicated = table.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*key, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def with_match_flag(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`: whether the row's key exists in `table`, which must have one row per key."""
    lookup_keys = table.select(on).withColumn(flag_col, F.lit(True))
    return lookup_join(rows, lookup_keys, on).withColumn(
        flag_col, F.expr(f"{flag_col} IS NOT NULL")
    )


def split_hot_groups(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into non-hot and hot groups. The second result is None if there are no hot groups.

    Hot groups are sliced by `range_partition_groups`. Input that is not a plain scan is materialised
    first, unless its sources are too small to contain a hot key.
    """
    if not is_scan(rows):
        if input_bytes(rows) < _get_hot_key_threshold(rows) * _BYTES_PER_ROW:
            return rows, None
        rows = materialise(rows)
    hot_hashes = list(hot_keys(rows, group_cols))
    if not hot_hashes:
        return rows, None
    is_hot = F.xxhash64(*group_cols).isin(hot_hashes)
    return rows.where(~is_hot), range_partition_groups(
        rows.where(is_hot), group_cols, order_by
    )


def range_partition_groups(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition groups by `order_by` into slices that each fit in one task.

    `SLICE_COLUMN` increases with the sort order within a group. The result is materialised, so all
    downstream stages see the same slices.
    """
    partitioned = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *group_cols, *order_by
    )
    return materialise(partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id()))


def join_slices(
    hot: DataFrame, slice_values: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join `slice_values` to the hot rows, and repartition so that each slice has its own task.

    `slice_values` has one row per group and slice. That is fewer than two rows per shuffle partition,
    which bounds the broadcast size.
    """
    joined = hot.join(F.broadcast(slice_values), [*group_cols, SLICE_COLUMN])
    return joined.repartitionById(
        get_shuffle_partitions(hot.sparkSession), F.col(SLICE_COLUMN)
    )


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))


def _get_hot_key_threshold(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))
