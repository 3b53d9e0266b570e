"""Delete rows and update primary keys, applying the referential actions of the model's foreign keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.errors import ConstraintViolationError
from tillwork.model import (
    CASCADE,
    MODEL,
    RESTRICT,
    SET_NULL,
    Table,
    get_referencing_keys,
    get_model_table,
)
from tillwork.operators.frames import union_all
from tillwork.operators.integrity import count_violations
from tillwork.operators.skew import lookup_join, with_match_flag
from tillwork.runtime import materialise, create_local_df
from tillwork.tables import Change, Tables

REJECTED_DELETES = "refused_deletes"


class Deletion(NamedTuple):
    """Rows to delete from a table, given as a SQL predicate or a DataFrame with its primary key columns."""

    table: str
    rows: str | DataFrame = "true"


def delete_rows(tables: Tables, deletions: Sequence[Deletion]) -> Change:
    """Apply the deletions in order, each to the result of the previous ones.

    Child rows are deleted (CASCADE) or have their foreign key cleared (SET_NULL), as the model defines.
    A row still referenced by a RESTRICT foreign key is kept with all its children, while the other rows
    are deleted. `REJECTED_DELETES` lists each such row and a table that blocks its deletion.
    """
    state = _CascadeState(tables)
    for table_name, selection in deletions:
        state.delete(get_model_table(table_name), selection)
    return Change(
        replace={**state.remaining, REJECTED_DELETES: union_all(state.refusals)},
        last_ids={
            table_name: tables.last_id(table_name)
            for table_name in state.remaining
            if MODEL[table_name].serial
        },
    )


def update_primary_keys(tables: Tables, table_name: str, mapping: DataFrame) -> Change:
    """Update primary keys in `table_name` and cascade the update to every referencing foreign key.

    `mapping` has the old value in each key column and the new value in `new_<column>`. Keys may be
    swapped. Raises `ConstraintViolationError` if the new keys would violate a model constraint.
    """
    table = get_model_table(table_name)
    new_key = [f"new_{column}" for column in table.key]
    mapping = materialise(mapping.select(*table.key, *new_key).distinct())
    _validate_key_mapping(mapping, table.key)

    def remap_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return (
            lookup_join(df, mapping.toDF(*columns, *new_key), columns)
            .withColumns(
                {old: F.coalesce(new, old) for old, new in zip(columns, new_key)}
            )
            .drop(*new_key)
        )

    updated_tables = {table_name: remap_keys(tables[table_name], table.key)}
    for child, field in get_referencing_keys(table_name):
        updated_tables[child.name] = remap_keys(
            updated_tables.get(child.name, tables[child.name]), [field.name]
        )
    if violations := count_violations(
        tables.after(Change(replace=updated_tables)), [table_name], keys_only=True
    ):
        raise ConstraintViolationError(violations)
    if not table.serial:
        return Change(replace=updated_tables)
    max_new_id = mapping.agg(F.max(new_key[0])).first()[0] or 0
    return Change(
        replace=updated_tables,
        last_ids={table_name: max(max_new_id, tables.last_id(table_name))},
    )


def nullify_foreign_key(
    children: DataFrame, deleted_keys: DataFrame, column: str
) -> DataFrame:
    """Set `column` to null where it matches one of `deleted_keys`, and flag those rows as parent_gone."""
    flagged = with_match_flag(children, deleted_keys, column, "parent_gone")
    return flagged.withColumn(column, F.expr(f"IF(parent_gone, NULL, {column})"))


class _CascadeState:
    """Tracks the modified tables and rejected deletes across a sequence of deletions."""

    def __init__(self, tables: Tables):
        self._tables = tables
        self.remaining: dict[str, DataFrame] = {}
        self.refusals = [
            create_local_df(
                tables.spark,
                [],
                "table_name string, row_key string, blocking_table string",
            )
        ]

    def delete(self, table: Table, selection: str | DataFrame) -> None:
        df = self._rows(table)
        blockers = self._blockers(table)
        if isinstance(selection, str) and blockers is None:
            # No RESTRICT foreign key can block the delete, so this table can be filtered without a join.
            keys_to_delete = df.where(selection).select(table.key)
            self.remaining[table.name] = df.where(f"({selection}) IS NOT TRUE")
        else:
            selected_rows = (
                df.where(selection)
                if isinstance(selection, str)
                else df.join(selection, table.key, "semi")
            )
            keys_to_delete = self._refuse_blocked(
                table, selected_rows.select(table.key), blockers
            )
            self.remaining[table.name] = df.join(keys_to_delete, table.key, "left_anti")
        self._follow(table, keys_to_delete)

    def _rows(self, table: Table) -> DataFrame:
        return self.remaining.get(table.name, self._tables[table.name])

    def _blockers(self, table: Table) -> DataFrame | None:
        """Return each key of `table` referenced by a RESTRICT foreign key, with the first such blocking_table.

        Checking direct children is enough: no RESTRICT foreign key references a table that a cascade can reach.
        """
        restrict_fks = [
            (child, field)
            for child, field in get_referencing_keys(table.name)
            if field.on_delete is RESTRICT
        ]
        if not restrict_fks:
            return None
        references = union_all(
            self._rows(child).selectExpr(
                f"{field.name} AS {table.key[0]}", f"{index} AS holder"
            )
            for index, (child, field) in enumerate(restrict_fks)
        )
        first_blocking_table = F.get(
            F.lit([child.name for child, _ in restrict_fks]), F.min("holder")
        )
        return references.groupBy(table.key).agg(
            first_blocking_table.alias("blocking_table")
        )

    def _refuse_blocked(
        self, table: Table, keys: DataFrame, blockers: DataFrame | None
    ) -> DataFrame:
        """Record blocked keys as rejected deletes and return the keys that can be deleted."""
        if blockers is None:
            return materialise(keys)
        checked_keys = materialise(keys.join(blockers, table.key, "left"))
        rejection_exprs = (
            f"'{table.name}' AS table_name",
            f"STRING({table.key[0]}) AS row_key",
            "blocking_table",
        )
        self.refusals.append(
            checked_keys.where("blocking_table IS NOT NULL").selectExpr(
                *rejection_exprs
            )
        )
        return checked_keys.where("blocking_table IS NULL").select(table.key)

    def _follow(self, table: Table, deleted_keys: DataFrame) -> None:
        """Recursively apply the ON DELETE actions for `deleted_keys` to the table's descendants."""
        for child, field in get_referencing_keys(table.name):
            parent_keys = deleted_keys.toDF(field.name)
            if field.on_delete is SET_NULL:
                self.remaining[child.name] = nullify_foreign_key(
                    self._rows(child), parent_keys, field.name
                ).drop("parent_gone")
            elif field.on_delete is CASCADE:
                child_df = self._rows(child)
                self.remaining[child.name] = lookup_join(
                    child_df, parent_keys, field.name, "left_anti"
                )
                if get_referencing_keys(child.name):
                    self._follow(
                        child,
                        lookup_join(
                            child_df, parent_keys, field.name, "left_semi"
                        ).select(child.key),
                    )


def _validate_key_mapping(mapping: DataFrame, old_key: Sequence[str]) -> None:
    incomplete = mapping.where(
        " OR ".join(f"{column} IS NULL" for column in mapping.columns)
    ).select(old_key)
    ambiguous = mapping.groupBy(old_key).count().where("count > 1").select(old_key)
    if invalid_key := incomplete.unionByName(ambiguous).first():
        raise ValueError(
            f"the mapping must give {invalid_key.asDict()} exactly one new key, without nulls"
        )
