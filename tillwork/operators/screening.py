"""Validate the rows of a raw export against the data model's constraints before loading."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.model import MODEL
from tillwork.operators import raw_checks
from tillwork.operators.frames import union_all
from tillwork.operators.graphs import cut_off_nodes
from tillwork.operators.skew import lookup_join
from tillwork.runtime import materialise
from tillwork.sources.raw_rows import typed

LOADED = "loaded"


def validate_rows(parsed_rows: DataFrame) -> DataFrame:
    """Add an outcome column to parsed rows: the first failed check, or `LOADED`.

    The checks are, in order: unreadable, null_value, out_of_range, duplicate_key, duplicate_value
    and orphan. Deduplication keeps the smallest row_id. Orphan rejection cascades to child rows,
    and does not restore a duplicate that was dropped in favour of the orphan.
    """
    row_error_sql = f"""
        CASE WHEN cells IS NULL THEN 'unreadable'
             WHEN size({raw_checks.null_columns_sql()}) > 0 THEN 'null_value'
             WHEN size({raw_checks.out_of_range_sql()}) > 0 THEN 'out_of_range' END"""
    rows = materialise(
        parsed_rows.selectExpr(
            "row_id", "table_name", "cells", f"{row_error_sql} AS own_fault"
        )
    )
    valid_rows = rows.where("own_fault IS NULL")
    duplicates = _find_duplicates(valid_rows)
    orphans = _find_orphans(valid_rows.join(duplicates, "row_id", "left_anti"))
    violations = duplicates.unionByName(
        orphans.selectExpr("row_id", "'orphan' AS fault")
    )
    return rows.join(violations, "row_id", "left").selectExpr(
        "row_id",
        "table_name",
        "cells",
        f"coalesce(own_fault, fault, '{LOADED}') AS outcome",
    )


def _find_duplicates(rows: DataFrame) -> DataFrame:
    """Return row_id and fault for rows that duplicate an earlier row's primary key or, failing that, unique value."""

    def find_key_duplicates(keys: DataFrame, fault: str) -> DataFrame:
        key_cols = ["table_name", "rule", "row_key"]
        key_stats = keys.groupBy(key_cols).agg(
            F.expr("min(row_id) AS first_id"), F.expr("count(*) AS count")
        )
        duplicates = lookup_join(
            keys, materialise(key_stats.where("count > 1")), key_cols, "inner"
        ).where("row_id > first_id")
        return materialise(duplicates.selectExpr("row_id", f"'{fault}' AS fault"))

    is_primary_key = F.col("rule") == raw_checks.PRIMARY_KEY
    pk_duplicates = find_key_duplicates(
        raw_checks.extract_unique_keys(rows).where(is_primary_key), "duplicate_key"
    )
    tables_with_unique_column = [
        name
        for name, table in MODEL.items()
        if any(field.unique for field in table.fields)
    ]
    deduplicated = _filter_by_table(rows, tables_with_unique_column).join(
        pk_duplicates, "row_id", "left_anti"
    )
    return pk_duplicates.unionByName(
        find_key_duplicates(
            raw_checks.extract_unique_keys(deduplicated).where(~is_primary_key),
            "duplicate_value",
        )
    )


def _find_orphans(rows: DataFrame) -> DataFrame:
    """Return the row_id of rows with a missing parent, and of all their descendants.

    Categories are self-referencing and can nest to any depth. All other tables are checked one
    dependency level at a time, so each row's foreign keys are looked up only once.
    """
    categories = materialise(
        typed(rows, "product_type").selectExpr(
            "row_id", "type_id AS node", "parent_type_id AS parent"
        )
    )
    orphans = [
        categories.join(cut_off_nodes(categories), "node", "left_semi").select("row_id")
    ]
    for depth in range(1, max(map(_dependency_depth, MODEL)) + 1):
        child_tables = [name for name in MODEL if _dependency_depth(name) == depth]
        parent_tables = [
            field.parent for name in child_tables for field in MODEL[name].foreign_keys
        ]
        valid_parents = _filter_by_table(rows, parent_tables).join(
            union_all(orphans), "row_id", "left_anti"
        )
        violations = raw_checks.find_foreign_key_violations(
            _filter_by_table(rows, child_tables),
            raw_checks.extract_parent_keys(valid_parents),
        )
        orphans.append(materialise(violations.select("row_id")))
    return union_all(orphans).distinct()


@cache
def _dependency_depth(table: str) -> int:
    """Return the length of the longest foreign key chain from `table`, ignoring self-references."""
    parent_tables = {field.parent for field in MODEL[table].foreign_keys} - {table}
    return max((_dependency_depth(parent) + 1 for parent in parent_tables), default=0)


def _filter_by_table(rows: DataFrame, table_names: list[str]) -> DataFrame:
    return rows.where(F.col("table_name").isin(table_names))
