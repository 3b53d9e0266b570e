"""Jobs that run cascading primary key updates across the model tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.cascades import update_primary_keys
from tillwork.operators.frames import union_all
from tillwork.runtime import materialise, temporary_steps
from tillwork.sources.dataset import open_working_dataset

BARCODE_LENGTH = 13

# Maps each table that references a barcode to the output column for its reference count.
_BARCODE_REF_COUNT_COLUMNS = {
    "product_type_assignment": "category_refs",
    "product_supplier": "offer_refs",
    "store_inventory": "inventory_refs",
    "sale_detail": "sale_refs",
    "purchase_order_detail": "order_refs",
    "supply_record_detail": "receipt_refs",
}


def change_keys(
    spark: SparkSession,
    source: str,
    *,
    table: str,
    mapping: DataFrame,
    dataset: str | None = None,
) -> DataFrame:
    """Update a model table's primary keys, cascade to the referencing foreign keys, and return the updated table.

    For each key column, `mapping` has the old value in `<column>` and the new value in `new_<column>`.
    """
    target = open_working_dataset(spark, source, dataset)
    with temporary_steps(spark):
        target.commit(update_primary_keys(target.tables, table, mapping))
    return target.tables[table]


def rekey_barcodes(
    spark: SparkSession, source: str, *, dataset: str | None = None
) -> DataFrame:
    """Zero-pad short barcodes to 13 digits in all tables, skipping any that would cause a key collision.

    Returns each product's outcome, with per-table counts of references to its new barcode after the commit.
    """
    target = open_working_dataset(spark, source, dataset)
    outcomes_df = materialise(
        target.tables.product.selectExpr(
            "barcode_number AS old_barcode",
            f"lpad(barcode_number, greatest(length(barcode_number), {BARCODE_LENGTH}), '0') AS padded",
        )
        .selectExpr(
            "*",
            """CASE WHEN padded = old_barcode THEN 'unchanged'
                    WHEN count(*) OVER (PARTITION BY padded) > 1 THEN 'conflict'
                    ELSE 'changed' END AS outcome""",
        )
        .selectExpr(
            "old_barcode",
            "IF(outcome = 'changed', padded, old_barcode) AS new_barcode",
            "outcome",
        )
    )
    mapping = outcomes_df.where("outcome = 'changed'").selectExpr(
        "old_barcode AS barcode_number", "new_barcode AS new_barcode_number"
    )
    with temporary_steps(spark):
        target.commit(update_primary_keys(target.tables, "product", mapping))

    updated_tables = target.tables
    count_columns = list(_BARCODE_REF_COUNT_COLUMNS.values())
    ref_counts = (
        union_all(
            updated_tables[table].selectExpr(
                "barcode_number AS new_barcode", f"{table_index} AS used_in"
            )
            for table_index, table in enumerate(_BARCODE_REF_COUNT_COLUMNS)
        )
        .groupBy("new_barcode")
        .agg(
            *(
                F.expr(f"count_if(used_in = {table_index}) AS {column}")
                for table_index, column in enumerate(count_columns)
            )
        )
    )
    return (
        outcomes_df.join(ref_counts, "new_barcode", "left")
        .select(*outcomes_df.columns, *count_columns)
        .fillna(0, count_columns)
    )
