"""Readers for the chain's read-only export: ten record tables and two raw feeds, as `<name>.parquet`.

Seven of the 17 model tables are denormalized into a related export table, as flags or arrays.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwork.model import MODEL, REQUIRED_TABLES
from tillwork.runtime import create_local_df
from tillwork.sources.files import Folder
from tillwork.tables import Tables

EXPORT_SCHEMAS = {
    "store": MODEL["store"].ddl,
    "product": MODEL["product"].ddl + ", brand_name string",
    "product_type": MODEL["product_type"].ddl + ", barcodes array<string>",
    "supplier_catalog": MODEL["supplier"].ddl
    + ", offers array<struct<barcode_number: string, supply_price: bigint>>",
    "store_inventory": MODEL["store_inventory"].ddl,
    "customer_account": MODEL["customer"].ddl
    + ", is_member boolean, member_name string, point bigint, is_non_member boolean",
    "sale": MODEL["sale"].ddl,
    "sale_detail": MODEL["sale_detail"].ddl,
    "purchase_order": MODEL["purchase_order"].ddl
    + ", details array<struct<barcode_number: string, order_quantity: bigint>>",
    "supply_record": MODEL["supply_record"].ddl
    + ", details array<struct<barcode_number: string, supplied_quantity: bigint>>",
    "request_log": "request_id bigint, kind string, requested_at timestamp_ntz, store_id bigint, "
    "supplier_id bigint, order_id bigint, phone string, enroll string, member_name string, "
    "entries array<struct<barcode_number: string, quantity: string>>",
    "import_row": "row_id bigint, target_table string, payload string",
}

# Maps each model table to the export table that stores it.
EXPORT_TABLE_BY_MODEL_TABLE = {name: name for name in MODEL} | {
    "brand": "product",
    "product_type_assignment": "product_type",
    "customer": "customer_account",
    "member": "customer_account",
    "non_member": "customer_account",
    "supplier": "supplier_catalog",
    "product_supplier": "supplier_catalog",
    "purchase_order_detail": "purchase_order",
    "supply_record_detail": "supply_record",
}
_OPTIONAL_EXPORT_TABLES = {
    export_table
    for name, export_table in EXPORT_TABLE_BY_MODEL_TABLE.items()
    if name not in REQUIRED_TABLES
}


def export_path(export_dir: str, name: str) -> str:
    """Return the Parquet path of an export table or feed."""
    return f"{export_dir}/{name}.parquet"


def read_export(spark: SparkSession, export_dir: str, name: str) -> DataFrame:
    """Read an export table or feed with its declared schema."""
    return spark.read.schema(EXPORT_SCHEMAS[name]).parquet(
        export_path(export_dir, name)
    )


def stream_export(
    spark: SparkSession, export_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an export table or feed as a file stream, oldest files first."""
    reader = spark.readStream.schema(EXPORT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
    return reader.parquet(f"{export_dir}/{{{name}.parquet}}")


def load_export_tables(spark: SparkSession, export_dir: str) -> Tables:
    """Normalize the export into the model tables. Files are opened lazily, only when a job uses them.

    The category and delivery tables are optional and are empty if missing from the export.
    """

    def read_table(name: str) -> DataFrame:
        is_missing_optional = (
            name in _OPTIONAL_EXPORT_TABLES
            and not Folder(spark, export_path(export_dir, name)).exists()
        )
        if is_missing_optional and Folder(spark, export_dir).exists():
            return create_local_df(spark, [], EXPORT_SCHEMAS[name])
        return read_export(spark, export_dir, name)

    def read_exploded(name: str, array_column: str) -> DataFrame:
        return (
            read_table(name)
            .selectExpr("*", f"inline({array_column})")
            .drop(array_column)
        )

    view_readers = {
        "accounts": partial(read_table, "customer_account"),
        "catalog": partial(read_table, "product"),
        "offers": partial(read_exploded, "supplier_catalog", "offers"),
        "order_lines": partial(read_exploded, "purchase_order", "details"),
        "receipt_lines": partial(read_exploded, "supply_record", "details"),
    }
    derived_readers = {
        "brand": lambda: read_table("product")
        .select("brand_id", "brand_name")
        .distinct(),
        "product_type_assignment": lambda: read_table("product_type").selectExpr(
            "type_id", "explode(barcodes) AS barcode_number"
        ),
        "member": lambda: read_table("customer_account").where("is_member"),
        "non_member": lambda: read_table("customer_account").where("is_non_member"),
        "product_supplier": view_readers["offers"],
        "purchase_order_detail": view_readers["order_lines"],
        "supply_record_detail": view_readers["receipt_lines"],
    }

    def read_model_table(name: str) -> DataFrame:
        source_df = (
            derived_readers[name]()
            if name in derived_readers
            else read_table(EXPORT_TABLE_BY_MODEL_TABLE[name])
        )
        return source_df.select(MODEL[name].columns)

    return Tables(
        spark, {name: partial(read_model_table, name) for name in MODEL} | view_readers
    )
