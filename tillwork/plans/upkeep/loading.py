"""Jobs that load, open, compact and copy datasets, and report their row counts."""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwork.errors import ConstraintViolationError, MissingTablesError
from tillwork.model import CATEGORY_TABLES, MODEL, SUPPLY_TABLES
from tillwork.operators.frames import union_all
from tillwork.operators.integrity import count_violations
from tillwork.runtime import get_shuffle_partitions, create_local_df
from tillwork.sources.catalog import load_catalog_tables, save_to_catalog
from tillwork.sources.dataset import (
    DataSet,
    Source,
    is_folder,
    open_tables,
    open_stored_dataset,
    open_target_dataset,
)
from tillwork.tables import Change, Tables

log = logging.getLogger(__name__)

_ROW_COUNT_SCHEMA = "table_name string, row_count bigint"


def table_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count of each of the 17 model tables."""
    return count_table_rows(open_tables(spark, source), MODEL)


def load_dataset(
    spark: SparkSession,
    source: Source,
    *,
    dataset: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite a dataset with the 17 tables of `source`, and return the row counts written.

    If the tables violate a model constraint, nothing is committed: the violations are logged and
    every row_count is null, or, if `strict`, `ConstraintViolationError` is raised.

    A source dataset's logs, ID counters and progress are also copied, so no request is reprocessed.
    """
    if is_folder(source):
        source_dataset = open_stored_dataset(spark, source)
        source_dataset.require_model()
        tables, auxiliary_change = source_dataset.tables, source_dataset.rewritten(
            name for name in source_dataset.names if name not in MODEL
        )
    else:
        tables, auxiliary_change = open_tables(spark, source), Change()
    if violations := count_violations(tables):
        if strict:
            raise ConstraintViolationError(violations)
        log.error("nothing was loaded: %s", ConstraintViolationError(violations))
        return create_local_df(
            spark, [(name, None) for name in MODEL], _ROW_COUNT_SCHEMA
        )
    target = open_target_dataset(spark, dataset)
    target.commit(
        Change(replace={name: tables[name] for name in MODEL}) | auxiliary_change,
        afresh=True,
    )
    return count_table_rows(target.tables, MODEL)


def open_dataset(spark: SparkSession, folder: str) -> DataSet:
    """Open a dataset or export and run the startup check that all required tables exist in storage.

    Raises `MissingTablesError` listing every missing table. Datasets that predate delivery tracking
    are migrated by creating the two supply tables, empty. Exports are never modified.
    """
    dataset = open_stored_dataset(spark, folder)
    dataset.require_model()
    tables_to_create = {
        name: create_local_df(spark, [], MODEL[name].ddl)
        for name in SUPPLY_TABLES
        if not dataset.holds(name)
    }
    tables_to_drop = [
        name for name in CATEGORY_TABLES if name in dataset and not dataset.holds(name)
    ]
    if dataset.version and (tables_to_create or tables_to_drop):
        dataset.commit(Change(replace=tables_to_create), without=tables_to_drop)
    return dataset


def dataset_status(spark: SparkSession, source: str) -> DataFrame:
    """Open a dataset and report each model table as present, created, missing or absent.

    If a required table is missing, the dataset is left unchanged and no rows are counted.
    """
    dataset = open_stored_dataset(spark, source)
    statuses = {name: "present" if dataset.holds(name) else "absent" for name in MODEL}
    tables_to_count = []
    try:
        dataset = open_dataset(spark, source)
        tables_to_count = [name for name in MODEL if dataset.holds(name)]
        statuses |= {
            name: "created" for name in tables_to_count if statuses[name] == "absent"
        }
    except MissingTablesError as error:
        log.error("%s", error)
        statuses |= dict.fromkeys(error.tables, "missing")
    status_df = create_local_df(
        spark, list(statuses.items()), "table_name string, status string"
    )
    return status_df.join(
        count_table_rows(dataset.tables, tables_to_count), "table_name", "left"
    )


def compact_dataset(
    spark: SparkSession, source: str, *, tables: Sequence[str] | None = None
) -> DataFrame:
    """Compact the appends and patches of `tables` (all by default), and return the unreferenced folders."""
    dataset = open_dataset(spark, source)
    if not dataset.version:
        raise ValueError(f"{source} is an export, not a data set")
    if unknown_tables := sorted(set(tables or ()) - set(dataset.names)):
        raise ValueError(f"{source} has no table {', '.join(unknown_tables)}")
    dataset.commit(dataset.rewritten(tables or dataset.names))
    return create_local_df(
        spark,
        [(folder,) for folder in dataset.unlisted_folders()],
        "unused_folder string",
    )


def copy_to_catalog(
    spark: SparkSession, source: Source, *, database: str, buckets: int | None = None
) -> DataFrame:
    """Copy the tables into an empty database, with sales bucketed for analytics, and return row counts.

    Read-only jobs can then use `catalog:<database>` as their source.
    """
    save_to_catalog(
        open_tables(spark, source), database, buckets or get_shuffle_partitions(spark)
    )
    return count_table_rows(load_catalog_tables(spark, database), MODEL)


def count_table_rows(tables: Tables, table_names: Collection[str]) -> DataFrame:
    """Return (table_name, row_count) for each table in `table_names`."""
    zero_counts = create_local_df(
        tables.spark, [(name, 0) for name in table_names], _ROW_COUNT_SCHEMA
    )
    unit_counts = (
        tables[name].selectExpr(f"'{name}' AS table_name", "1L AS row_count")
        for name in table_names
    )
    return (
        union_all([zero_counts, *unit_counts])
        .groupBy("table_name")
        .sum()
        .toDF(*zero_counts.columns)
    )
