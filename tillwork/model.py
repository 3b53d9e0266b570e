"""Schemas and constraints for the 17 tables of the retail data model.

Parquet does not enforce these constraints, so they are declared here as metadata. The integrity
checks, raw import and cascading deletes are all driven by these definitions.
"""

from dataclasses import dataclass
from datetime import datetime
from enum import Enum

NUMBER = "bigint"
TEXT = "string"
TIME = "timestamp_ntz"

MAX_BIGINT = 2**63 - 1

# Sentinel column default that resolves to the load timestamp.
NOW = "now"

# Jobs never read the system clock, so reruns are deterministic. They use this timestamp
# when the caller does not provide one.
DEFAULT_NOW = datetime(2025, 7, 1)


class OnDelete(Enum):
    """Referential action applied to child rows when their parent row is deleted."""

    CASCADE = "cascade"
    RESTRICT = "restrict"
    SET_NULL = "set null"


CASCADE, RESTRICT, SET_NULL = OnDelete


@dataclass(frozen=True)
class Field:
    """A column definition. Setting `parent` makes it a foreign key to that table's primary key."""

    name: str
    type: str
    parent: str | None = None
    on_delete: OnDelete | None = None
    key: bool = False
    nullable: bool = False
    unique: bool = False
    minimum: int | None = None
    default: int | str | None = None


class Table:
    """A table definition. `serial` tables have auto-incrementing IDs that are never reused."""

    def __init__(self, name: str, *fields: Field, serial: bool = False):
        self.name = name
        self.fields = fields
        self.serial = serial
        self.columns = [field.name for field in fields]
        self.key = [field.name for field in fields if field.key]
        self.foreign_keys = [field for field in fields if field.parent]
        self.ddl = ", ".join(f"{field.name} {field.type}" for field in fields)


# Tables are listed in dependency order: parents before children.
MODEL = {
    table.name: table
    for table in (
        Table(
            "store",
            Field("store_id", NUMBER, key=True),
            Field("state", TEXT),
            Field("city", TEXT),
            Field("street_name", TEXT),
            Field("street_number", TEXT),
            Field("open_time", TEXT),
            Field("close_time", TEXT),
        ),
        Table(
            "brand",
            Field("brand_id", NUMBER, key=True),
            Field("brand_name", TEXT, unique=True),
        ),
        Table(
            "product",
            Field("barcode_number", TEXT, key=True),
            Field("product_name", TEXT),
            Field("specification", TEXT, nullable=True),
            Field("packaging", TEXT, nullable=True),
            Field("brand_id", NUMBER, "brand", RESTRICT),
        ),
        Table(
            "product_type",
            Field("type_id", NUMBER, key=True),
            Field("type_name", TEXT),
            Field("parent_type_id", NUMBER, "product_type", SET_NULL, nullable=True),
        ),
        Table(
            "product_type_assignment",
            Field("barcode_number", TEXT, "product", CASCADE, key=True),
            Field("type_id", NUMBER, "product_type", CASCADE, key=True),
        ),
        Table(
            "store_inventory",
            Field("store_id", NUMBER, "store", CASCADE, key=True),
            Field("barcode_number", TEXT, "product", RESTRICT, key=True),
            Field("stock_quantity", NUMBER, minimum=0),
            Field("selling_price", NUMBER, minimum=0),
        ),
        Table(
            "customer",
            Field("customer_id", NUMBER, key=True),
            Field("phone_number", TEXT, unique=True),
        ),
        Table(
            "member",
            Field("customer_id", NUMBER, "customer", CASCADE, key=True),
            Field("member_name", TEXT),
            Field("point", NUMBER, minimum=0, default=0),
        ),
        Table(
            "non_member",
            Field("customer_id", NUMBER, "customer", CASCADE, key=True),
        ),
        Table(
            "sale",
            Field("sale_id", NUMBER, key=True),
            Field("store_id", NUMBER, "store", RESTRICT),
            Field("customer_id", NUMBER, "customer", SET_NULL, nullable=True),
            Field("sale_date", TIME, default=NOW),
            Field("total_amount", NUMBER, minimum=0, default=0),
            serial=True,
        ),
        Table(
            "sale_detail",
            Field("sale_id", NUMBER, "sale", CASCADE, key=True),
            Field("barcode_number", TEXT, "product", RESTRICT, key=True),
            Field("quantity", NUMBER, minimum=1),
            Field("unit_price", NUMBER, minimum=0),
        ),
        Table(
            "supplier",
            Field("supplier_id", NUMBER, key=True),
            Field("supplier_name", TEXT),
            Field("phone_number", TEXT, nullable=True),
        ),
        Table(
            "product_supplier",
            Field("supplier_id", NUMBER, "supplier", CASCADE, key=True),
            Field("barcode_number", TEXT, "product", CASCADE, key=True),
            Field("supply_price", NUMBER, minimum=0),
        ),
        Table(
            "purchase_order",
            Field("order_id", NUMBER, key=True),
            Field("store_id", NUMBER, "store", RESTRICT),
            Field("supplier_id", NUMBER, "supplier", RESTRICT),
            Field("order_date", TIME, default=NOW),
            serial=True,
        ),
        Table(
            "purchase_order_detail",
            Field("order_id", NUMBER, "purchase_order", CASCADE, key=True),
            Field("barcode_number", TEXT, "product", RESTRICT, key=True),
            Field("order_quantity", NUMBER, minimum=1),
        ),
        Table(
            "supply_record",
            Field("receipt_id", NUMBER, key=True),
            Field("order_id", NUMBER, "purchase_order", CASCADE),
            Field("supplier_id", NUMBER, "supplier", RESTRICT),
            Field("supplied_at", TIME),
            serial=True,
        ),
        Table(
            "supply_record_detail",
            Field("receipt_id", NUMBER, "supply_record", CASCADE, key=True),
            Field("barcode_number", TEXT, "product", RESTRICT, key=True),
            Field("supplied_quantity", NUMBER, minimum=1),
        ),
    )
}

CATEGORY_TABLES = ("product_type", "product_type_assignment")
SUPPLY_TABLES = ("supply_record", "supply_record_detail")
REQUIRED_TABLES = tuple(
    name for name in MODEL if name not in CATEGORY_TABLES + SUPPLY_TABLES
)
SERIAL_TABLES = tuple(name for name, table in MODEL.items() if table.serial)

# A given column name has the same type in every table.
COLUMN_TYPES = {
    field.name: field.type for table in MODEL.values() for field in table.fields
}

# Primary key of store_inventory: one row per product per store.
INVENTORY_KEY = ["store_id", "barcode_number"]


def get_referencing_keys(parent: str) -> list[tuple[Table, Field]]:
    """Return a (child table, field) pair for every foreign key that references `parent`."""
    return [
        (table, field)
        for table in MODEL.values()
        for field in table.foreign_keys
        if field.parent == parent
    ]


def get_model_table(name: str) -> Table:
    """Return the table definition for `name`, or raise a ValueError listing the valid names."""
    if name not in MODEL:
        raise ValueError(
            f"{name!r} is not a model table; choose from {', '.join(MODEL)}"
        )
    return MODEL[name]
