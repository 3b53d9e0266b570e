"""Model constraint checks for the parsed rows of a raw export, across all tables at once."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.model import MODEL, Table
from tillwork.operators.skew import lookup_join
from tillwork.sources.raw_rows import cell_sql

PRIMARY_KEY = "primary_key"

_PARENT_TABLES = sorted(
    {field.parent for table in MODEL.values() for field in table.foreign_keys}
)


def null_columns_sql() -> str:
    """Build SQL for an array of the row's non-nullable columns that are null."""

    def null_check_exprs(table: Table) -> Iterable[str]:
        for field in table.fields:
            if not field.nullable:
                yield f"IF({cell_sql(table, field.name)} IS NULL, '{field.name}', NULL)"

    return _array_by_table_sql(null_check_exprs)


def out_of_range_sql() -> str:
    """Build SQL for an array of (column_name, bad_value) for the row's values that are below their minimum."""

    def range_check_exprs(table: Table) -> Iterable[str]:
        for field in table.fields:
            if field.minimum is not None:
                value_sql = f"BIGINT({cell_sql(table, field.name)})"
                violation_sql = (
                    f"struct('{field.name}' AS column_name, {value_sql} AS bad_value)"
                )
                yield f"IF({value_sql} < {field.minimum}, {violation_sql}, NULL)"

    return _array_by_table_sql(range_check_exprs)


def extract_unique_keys(df: DataFrame) -> DataFrame:
    """Return one (row_id, table_name, rule, row_key) per key that must be unique, skipping keys with a null.

    `rule` is `PRIMARY_KEY` or the name of a unique column. Composite keys are concatenated with `|`.
    """

    def unique_key_exprs(table: Table) -> Iterable[str]:
        rules = {PRIMARY_KEY: table.key} | {
            field.name: [field.name] for field in table.fields if field.unique
        }
        return (
            f"struct('{rule}' AS rule, {_key_sql(table, key)} AS row_key)"
            for rule, key in rules.items()
        )

    return df.selectExpr(
        "row_id", "table_name", f"inline({_array_by_table_sql(unique_key_exprs)})"
    ).where("row_key IS NOT NULL")


def extract_parent_keys(df: DataFrame) -> DataFrame:
    """Return the table_name and key of each row a foreign key may reference. That key is always the first column."""
    return df.where(F.col("table_name").isin(_PARENT_TABLES)).selectExpr(
        "table_name", "get(cells, 0) AS row_key"
    )


def find_foreign_key_violations(df: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return the non-null foreign keys in `df` that are missing from `parent_keys`.

    `parent_keys` is the deduplicated output of `extract_parent_keys`. Each violation has row_id,
    table_name, column_name, parent_table and missing_key.
    """

    def foreign_key_exprs(table: Table) -> Iterable[str]:
        for field in table.foreign_keys:
            metadata_sql = (
                f"'{field.name}' AS column_name, '{field.parent}' AS parent_table"
            )
            yield f"struct({metadata_sql}, {cell_sql(table, field.name)} AS missing_key)"

    references = df.selectExpr(
        "row_id", "table_name", f"inline({_array_by_table_sql(foreign_key_exprs)})"
    )
    join_key = ["parent_table", "missing_key"]
    violations = lookup_join(
        references.where("missing_key IS NOT NULL"),
        parent_keys.toDF(*join_key),
        join_key,
        "left_anti",
    )
    return violations.select(references.columns)


def _key_sql(table: Table, columns: Sequence[str]) -> str:
    return " || '|' || ".join(cell_sql(table, column) for column in columns)


def _array_by_table_sql(build_exprs: Callable[[Table], Iterable[str]]) -> str:
    """Build SQL for an array of the non-null values of the expressions for the row's table.

    The array is null if `build_exprs` yields nothing for that table.
    """
    exprs_by_table = {
        name: ", ".join(build_exprs(table)) for name, table in MODEL.items()
    }
    when_clauses = " ".join(
        f"WHEN '{name}' THEN array({exprs})"
        for name, exprs in exprs_by_table.items()
        if exprs
    )
    return f"array_compact(CASE table_name {when_clauses} END)"
