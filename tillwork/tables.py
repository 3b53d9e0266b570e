"""The chain's state as a collection of DataFrames (`Tables`), and a change set to apply to it (`Change`)."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.model import MODEL
from tillwork.operators.frames import narrowed
from tillwork.operators.skew import is_scan
from tillwork.runtime import materialise, create_local_df

# The date column that identifies a row's period partition in `Change.replace_periods`.
PERIOD_COLUMN = "period"

# The optional column that marks a row of `Change.patch` as deleted.
TOMBSTONE_COLUMN = "removed"

# Commonly used join views and the model tables they depend on. A source that stores a view
# pre-joined may expose it under this name to avoid the join.
VIEW_SOURCES = {
    "accounts": {"customer", "member", "non_member"},
    "catalog": {"product", "brand"},
    "offers": {"supplier", "product_supplier"},
    "order_lines": {"purchase_order", "purchase_order_detail"},
    "receipt_lines": {"supply_record", "supply_record_detail"},
}

TableReaders = Mapping[str, Callable[[], DataFrame]]


def conform_to_schema(name: str, rows: DataFrame, *extra_exprs: str) -> DataFrame:
    """Cast `rows` to the schema of model table `name`, plus `extra_exprs`. Other tables are returned unchanged."""
    if name not in MODEL:
        return rows
    return rows.selectExpr(
        *(f"CAST({f.name} AS {f.type}) AS {f.name}" for f in MODEL[name].fields),
        *extra_exprs,
    )


def conformed_patch(name: str, rows: DataFrame) -> DataFrame:
    """Conform `Change.patch` rows to the model table's schema plus `TOMBSTONE_COLUMN`, which defaults to false."""
    return conform_to_schema(
        name,
        rows,
        (
            TOMBSTONE_COLUMN
            if TOMBSTONE_COLUMN in rows.columns
            else f"false AS {TOMBSTONE_COLUMN}"
        ),
    )


@dataclass(frozen=True)
class Change:
    """All writes from one job run, to be committed atomically.

    append: rows with new keys to insert, by table.
    patch: rows to upsert into model tables, one per key.
    replace: rows that overwrite the whole table, by table.
    replace_periods: rows that overwrite only the partitions present in `PERIOD_COLUMN`, by table.
    last_ids: the highest ID allocated so far, by table.
    progress: the input offset reached, by job.
    """

    append: Mapping[str, DataFrame] = field(default_factory=dict)
    patch: Mapping[str, DataFrame] = field(default_factory=dict)
    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    replace_periods: Mapping[str, DataFrame] = field(default_factory=dict)
    last_ids: Mapping[str, int] = field(default_factory=dict)
    progress: Mapping[str, int] = field(default_factory=dict)

    @property
    def frames(self) -> dict[str, DataFrame]:
        """The DataFrames to write, by table."""
        return {**self.append, **self.patch, **self.replace, **self.replace_periods}

    def __or__(self, other: Change) -> Change:
        """Merge two changes. They may write to the same table only if both append to it."""
        shared_appends = self.append.keys() & other.append.keys()
        if conflicts := (self.frames.keys() & other.frames.keys()) - shared_appends:
            raise ValueError(f"both changes touch {', '.join(sorted(conflicts))}")
        merged_fields = {
            field_name: {**value, **getattr(other, field_name)}
            for field_name, value in vars(self).items()
        }
        for name in shared_appends:
            merged_fields["append"][name] = conform_to_schema(
                name, self.append[name]
            ).unionByName(conform_to_schema(name, other.append[name]))
        return Change(**merged_fields)


class Tables:
    """An immutable collection of the model tables, each loaded lazily on first access.

    `tables.sale` and `tables["sale"]` are the same DataFrame. A model table that is missing from
    the source is empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        readers: TableReaders,
        last_ids: Mapping[str, int] | None = None,
        patches: TableReaders | None = None,
    ):
        self.spark = spark
        self._readers = dict(readers)
        self._last_ids = dict(last_ids or {})
        self._patches = dict(patches or {})
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> Tables:
        """Create an instance from existing DataFrames, such as catalog tables."""
        return cls(spark, {}).after(Change(replace=frames))

    def __contains__(self, name: str) -> bool:
        return name in self._readers

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._read(name, lambda rows: rows)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in MODEL:
            raise AttributeError(name)
        return self[name]

    def rows_for(self, name: str, keys: DataFrame) -> DataFrame:
        """Prune the table to a batch's `keys` using `narrowed`, so that join cost scales with batch size."""
        if name in self._patches:
            return self._read(name, partial(narrowed, keys=keys))
        return narrowed(self[name], keys)

    @property
    def accounts(self) -> DataFrame:
        """All customers with is_member, member_name, point and is_non_member."""
        return (
            self["accounts"]
            if "accounts" in self
            else _build_accounts(self.customer, self.member, self.non_member)
        )

    def accounts_for(self, phones: DataFrame) -> DataFrame:
        """Prune `accounts` to the given phone numbers, like `rows_for`. The result may include other accounts."""
        if "accounts" in self:
            return self.rows_for("accounts", phones)
        customers = self.rows_for("customer", phones)
        customers = customers if is_scan(customers) else materialise(customers)
        customer_ids = customers.select("customer_id")
        return _build_accounts(
            customers,
            self.rows_for("member", customer_ids),
            self.rows_for("non_member", customer_ids),
        )

    @property
    def catalog(self) -> DataFrame:
        """Products joined with their brand_name."""
        return self._view("catalog", "product", "brand", "brand_id")

    @property
    def offers(self) -> DataFrame:
        """Supplier offers joined with their supplier."""
        return self._view("offers", "product_supplier", "supplier", "supplier_id")

    @property
    def order_lines(self) -> DataFrame:
        """Purchase order lines joined with their order."""
        return self._view(
            "order_lines", "purchase_order_detail", "purchase_order", "order_id"
        )

    @property
    def receipt_lines(self) -> DataFrame:
        """Delivered lines joined with their receipt."""
        return self._view(
            "receipt_lines", "supply_record_detail", "supply_record", "receipt_id"
        )

    @property
    def sale_lines(self) -> DataFrame:
        """Sale lines joined with their sale."""
        return self.sale_detail.join(self.sale, "sale_id")

    @property
    def product_names(self) -> DataFrame:
        """A lookup table from barcode_number to product_name."""
        return self.product.select("barcode_number", "product_name")

    def last_id(self, table: str) -> int:
        """Return the highest ID allocated for `table`, or 0 if it has never had a row."""
        if table not in self._last_ids:
            (key,) = MODEL[table].key
            self._last_ids[table] = self[table].agg(F.max(key)).first()[0] or 0
        return self._last_ids[table]

    def latest_sale_day(self) -> date | None:
        """Return the date of the chain's latest sale, which analyses use as the current date."""
        return self.sale.selectExpr("to_date(max(sale_date))").first()[0]

    def overlay(
        self, readers: TableReaders, last_ids: Mapping[str, int], patches: TableReaders
    ) -> Tables:
        """Return a copy in which `readers`, with any `patches`, override the tables of the same names."""
        stale_views = {
            view for view, sources in VIEW_SOURCES.items() if sources & readers.keys()
        }
        retained_readers = {
            name: reader
            for name, reader in self._readers.items()
            if name not in stale_views
        }
        retained_patches = {
            name: patch for name, patch in self._patches.items() if name not in readers
        }
        serial_last_ids = {
            name: last_id
            for name, last_id in self._last_ids.items()
            if MODEL[name].serial
        }
        return Tables(
            self.spark,
            {**retained_readers, **readers},
            {**serial_last_ids, **last_ids},
            {**retained_patches, **patches},
        )

    def after(self, change: Change) -> Tables:
        """Return a copy with `change`'s appends, patches and replacements applied. Nothing is written."""

        def read_table(name: str) -> DataFrame:
            if name in change.patch:
                return self[name]
            rows = conform_to_schema(name, change.frames[name])
            return (
                self[name].unionByName(rows)
                if name in change.append and name in self
                else rows
            )

        readers = {
            name: partial(read_table, name)
            for name in (*change.append, *change.patch, *change.replace)
        }
        patches = {
            name: partial(conformed_patch, name, rows)
            for name, rows in change.patch.items()
        }
        return self.overlay(readers, change.last_ids, patches)

    def _read(self, name: str, prune: Callable[[DataFrame], DataFrame]) -> DataFrame:
        reader = self._readers.get(name)
        rows = prune(
            reader() if reader else create_local_df(self.spark, [], MODEL[name].ddl)
        )
        if name not in self._patches:
            return rows
        patch = prune(self._patches[name]())
        return rows.join(patch, MODEL[name].key, "left_anti").unionByName(
            patch.where(f"NOT {TOMBSTONE_COLUMN}").drop(TOMBSTONE_COLUMN)
        )

    def _view(
        self, name: str, child_table: str, parent_table: str, join_key: str
    ) -> DataFrame:
        return (
            self[name]
            if name in self
            else self[child_table].join(self[parent_table], join_key)
        )


def _build_accounts(
    customers: DataFrame, members: DataFrame, non_members: DataFrame
) -> DataFrame:
    flagged_members = members.selectExpr(
        "customer_id", "true AS is_member", "member_name", "point"
    )
    return (
        customers.join(flagged_members, "customer_id", "left")
        .join(
            non_members.selectExpr("*", "true AS is_non_member"), "customer_id", "left"
        )
        .fillna(False, ["is_member", "is_non_member"])
    )
