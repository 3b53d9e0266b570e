"""Parsing of an unvalidated export, in which each row has a table name and a JSON payload.

Parsed rows of all tables share one narrow schema: row_id, table_name and `cells`, an array of the row's
values as strings in its table's column order. This allows validating all 17 tables in a single pass.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.clock import parse_time_sql
from tillwork.model import (
    COLUMN_TYPES,
    DEFAULT_NOW,
    MODEL,
    NOW,
    NUMBER,
    TEXT,
    TIME,
    Table,
)

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"


def parse_rows(raw_df: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Parse every raw row, keeping its payload. `cells` is null for malformed rows.

    A row is malformed if its target is not a model table, its payload is not exactly one JSON object,
    or a value does not match its column type: numbers must be 64-bit JSON integers, and timestamps must
    be valid and formatted as `YYYY-MM-DD HH:MM:SS`. An omitted column takes its default and is counted
    in defaulted_count, while an explicit null stays null.
    """
    parse_expr = f"inline_outer({_parse_sql(list(MODEL), now)})"
    return raw_df.selectExpr(
        "row_id", "target_table AS table_name", "payload", parse_expr
    )


def parse_readable_rows(
    raw_df: DataFrame, now: datetime = DEFAULT_NOW, tables: Sequence[str] = tuple(MODEL)
) -> DataFrame:
    """Like `parse_rows`, but return only the well-formed rows of `tables`, without the payload column."""
    filtered_df = raw_df.where(F.col("target_table").isin(*tables))
    return filtered_df.selectExpr(
        "row_id", "target_table AS table_name", f"inline({_parse_sql(tables, now)})"
    )


def cell_sql(table: Table, column: str) -> str:
    """Build the SQL expression for a column's string value in a parsed row of `table`."""
    return f"get(cells, {table.columns.index(column)})"


def typed(parsed_df: DataFrame, *tables: str) -> DataFrame:
    """Filter parsed rows to `tables` and cast `cells` to typed columns, null where a table lacks the column."""

    def cast_column_sql(column: str) -> str:
        tables_with_column = (
            MODEL[name] for name in tables if column in MODEL[name].columns
        )
        cases = " ".join(
            f"WHEN '{table.name}' THEN {cell_sql(table, column)}"
            for table in tables_with_column
        )
        return f"try_cast(CASE table_name {cases} END AS {COLUMN_TYPES[column]}) AS {column}"

    columns = dict.fromkeys(column for name in tables for column in MODEL[name].columns)
    return parsed_df.where(F.col("table_name").isin(*tables)).selectExpr(
        "* EXCEPT (cells)", *map(cast_column_sql, columns)
    )


def _parse_sql(tables: Sequence[str], now: datetime) -> str:
    """Build SQL for an array that contains a (cells, defaulted_count) struct if the row is well-formed."""
    cases = " ".join(
        f"WHEN '{name}' THEN {_parse_table_sql(MODEL[name], now)}" for name in tables
    )
    return f"CASE target_table {cases} END"


def _parse_table_sql(table: Table, now: datetime) -> str:
    """Build the `_parse_sql` branch for one table. The payload is parsed once, with that table's schema.

    Spark's JSON reader ignores anything after the first value. To detect trailing content, the payload is
    wrapped in an array and followed by a sentinel object containing its hash. The payload is valid only
    if the sentinel is parsed as the second element.
    """
    sentinel_column = table.columns[0]
    wrapped_payload = f"""concat('{{"items":[', payload, ',{{"{sentinel_column}":', xxhash64(payload), '}}]}}')"""
    fields_ddl = ", ".join(
        f"{field.name}: {NUMBER if field.type == NUMBER else TEXT}"
        for field in table.fields
    )
    from_json_expr = f"from_json({wrapped_payload}, 'items array<struct<{fields_ddl}>>, fault string', {_STRICT_JSON_OPTIONS})"

    conditions = [
        "doc.fault IS NULL",
        "get(doc.items, 0) IS NOT NULL",
        f"try_cast(get(doc.items, 1).{sentinel_column} AS bigint) = xxhash64(payload)",
    ]
    cell_exprs, defaulted_flags = [], ["0L"]
    for field in table.fields:
        cell_expr = f"STRING(get(doc.items, 0).{field.name})"
        if field.type == TIME:
            conditions.append(
                f"({cell_expr} IS NULL OR {parse_time_sql(cell_expr)} IS NOT NULL)"
            )
        if field.default is not None:
            is_omitted = f"{cell_expr} IS NULL AND NOT array_contains(json_object_keys(payload), '{field.name}')"
            default = (
                f"{now:%Y-%m-%d %H:%M:%S}" if field.default == NOW else field.default
            )
            cell_expr = f"IF({is_omitted}, '{default}', {cell_expr})"
            defaulted_flags.append(f"INT({is_omitted})")
        cell_exprs.append(cell_expr)
    struct_expr = f"struct(array({', '.join(cell_exprs)}) AS cells, {' + '.join(defaulted_flags)} AS defaulted_count)"
    return f"transform(filter(array({from_json_expr}), doc -> {' AND '.join(conditions)}), doc -> {struct_expr})"
