"""Helpers for combining, deduplicating and pruning DataFrames."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.operators.skew import fits_broadcast, fits_one_task

_NUM_KEY_RANGES = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def first_row_per_key(rows: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the smallest `order_by` for each key.

    Partial aggregation means each task shuffles only one row per key.
    """
    value_columns = [column for column in rows.columns if column not in key]
    return (
        rows.groupBy(*key)
        .agg(F.min_by(F.struct(*value_columns), order_by).alias("first"))
        .select(*key, "first.*")
    )


def narrowed(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Pre-filter `rows` for a later join on the columns of `keys`. Non-matching rows may remain.

    If only `keys` is small enough to broadcast, a semi join drops non-matching rows before any shuffle.
    Multi-task scans also get range predicates on the ID columns, so files outside the ranges are skipped.
    """
    if fits_broadcast(rows) or not fits_broadcast(keys):
        return rows
    if not fits_one_task(rows):
        for key in (name for name, dtype in keys.dtypes if dtype == "bigint"):
            rows = rows.where(_key_range_predicate(keys, key))
    return rows.join(F.broadcast(keys.distinct()), keys.columns, "left_semi").select(
        rows.columns
    )


def prune_history(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prune a large `history` to the rows whose numeric `key` occurs in `batch`. A small one is returned as is.

    Range predicates derived from the batch's keys let the scan skip most files.
    """
    if fits_broadcast(history):
        return history
    return history.where(_key_range_predicate(batch, key)).join(
        batch.select(key).distinct(), key, "left_semi"
    )


def filter_new_keys(batch: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Return the rows of `batch` whose numeric `key` is not in `history`."""
    return batch.join(prune_history(history.select(key), batch, key), key, "left_anti")


def _key_range_predicate(batch: DataFrame, key: str) -> Column:
    """Build a predicate on `key` from a few ranges that cover the batch's keys. Nulls never match.

    Keys are bucketed so that an old outlier gets its own range instead of widening the range of recent keys.
    """
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    bucket = F.width_bucket(
        F.col(key).cast("double"),
        F.lit(float(min_key)),
        F.lit(float(max_key)),
        _NUM_KEY_RANGES,
    )
    ranges = (
        batch.dropna(subset=key).groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    return reduce(
        operator.or_, (F.col(key).between(lower, upper) for _, lower, upper in ranges)
    )
