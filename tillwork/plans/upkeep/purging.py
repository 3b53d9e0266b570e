"""Jobs that run cascading deletes across the model tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.clock import timestamp_literal_sql
from tillwork.model import MODEL, SET_NULL
from tillwork.operators.cascades import (
    REJECTED_DELETES,
    Deletion,
    delete_rows,
    nullify_foreign_key,
)
from tillwork.operators.frames import union_all
from tillwork.runtime import materialise, create_local_df, temporary_steps
from tillwork.sources.dataset import DataSet, open_working_dataset
from tillwork.tables import Tables

# Default retention cutoff: earlier records are expired, and customers with no sale since then are lapsed.
RETENTION_START = datetime(2025, 4, 1)


def delete_rows_cascade(
    spark: SparkSession,
    source: str,
    *,
    dataset: str | None = None,
    before: datetime = RETENTION_START,
) -> DataFrame:
    """Purge expired records, customers who aren't members, root categories and unreferenced master data.

    Returns each model table's row counts: before, deleted, set to null, rejected and after.
    """
    target = open_working_dataset(spark, source, dataset)
    deletions = [
        Deletion("sale", f"sale_date < {timestamp_literal_sql(before)}"),
        Deletion("purchase_order", f"order_date < {timestamp_literal_sql(before)}"),
        Deletion("customer", target.tables.accounts.where("NOT is_member")),
        Deletion("product_type", "parent_type_id IS NULL"),
        *map(Deletion, ("store", "supplier", "product", "brand")),
    ]
    return _apply_deletions(target, deletions)


def delete_by_keys(
    spark: SparkSession,
    source: str,
    *,
    table: str,
    keys: DataFrame,
    dataset: str | None = None,
) -> DataFrame:
    """Delete the rows of a model table that match `keys`, and return a per-table summary of affected rows."""
    return _apply_deletions(
        open_working_dataset(spark, source, dataset), [Deletion(table, keys)]
    )


def erase_lapsed_customers(
    spark: SparkSession,
    source: str,
    *,
    dataset: str | None = None,
    since: datetime = RETENTION_START,
) -> DataFrame:
    """Delete customers with no sale on or after `since`, and anonymise their sales.

    Returns all sales after the update, with a flag for those that this job anonymised.
    """
    target = open_working_dataset(spark, source, dataset)
    tables_before = target.tables
    active_customers = (
        tables_before.sale.where(f"sale_date >= {timestamp_literal_sql(since)}")
        .select("customer_id")
        .distinct()
    )
    lapsed_customers = materialise(
        tables_before.customer.select("customer_id").join(
            active_customers, "customer_id", "left_anti"
        )
    )
    with temporary_steps(spark):
        target.commit(
            delete_rows(tables_before, [Deletion("customer", lapsed_customers)])
        )
    return nullify_foreign_key(
        tables_before.sale, lapsed_customers, "customer_id"
    ).selectExpr(*MODEL["sale"].columns, "parent_gone AS anonymised")


def _apply_deletions(target: DataSet, deletions: Sequence[Deletion]) -> DataFrame:
    tables_before = target.tables
    with temporary_steps(target.spark):
        target.commit(delete_rows(tables_before, deletions))
    return _summarise_deletions(tables_before, target.tables)


def _summarise_deletions(tables_before: Tables, tables_after: Tables) -> DataFrame:
    """Compare two dataset versions by tagging rows and counting each tag per table."""

    def tag_rows(df: DataFrame, table_name_sql: str, tag: str) -> DataFrame:
        return df.selectExpr(f"{table_name_sql} AS table_name", f"'{tag}' AS mark")

    table_names_df = create_local_df(
        tables_before.spark, [(name,) for name in MODEL], "table_name string"
    )
    tagged_dfs = [
        tag_rows(table_names_df, "table_name", "listed"),
        tag_rows(tables_after[REJECTED_DELETES], "table_name", "refused"),
    ]
    for name, table in MODEL.items():
        tagged_dfs += [
            tag_rows(tables_before[name], repr(name), "before"),
            tag_rows(tables_after[name], repr(name), "after"),
        ]
        for field in table.foreign_keys:
            if field.on_delete is SET_NULL:
                non_null_df = tables_before[name].where(f"{field.name} IS NOT NULL")
                nullified_df = (
                    tables_after[name]
                    .where(f"{field.name} IS NULL")
                    .join(non_null_df, table.key, "left_semi")
                )
                tagged_dfs.append(tag_rows(nullified_df, repr(name), "nulled"))
    count_exprs = (
        f"count_if(mark = '{tag}') AS rows_{tag}"
        for tag in ("before", "nulled", "refused", "after")
    )
    return (
        union_all(tagged_dfs)
        .groupBy("table_name")
        .agg(*map(F.expr, count_exprs))
        .withColumn("rows_deleted", F.expr("rows_before - rows_after"))
        .select(
            "table_name",
            "rows_before",
            "rows_deleted",
            "rows_nulled",
            "rows_refused",
            "rows_after",
        )
    )
