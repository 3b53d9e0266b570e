"""Jobs that deduplicate and upsert customer accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.retail import customer_type
from tillwork.operators.frames import first_row_per_key
from tillwork.operators.merging import (
    IMPORTED_CUSTOMER_IDS,
    upsert_customers,
    merge_accounts_by_phone_digits,
)
from tillwork.runtime import materialise, temporary_steps
from tillwork.sources.dataset import open_working_dataset
from tillwork.sources.export import read_export
from tillwork.sources.raw_rows import parse_readable_rows, typed


def merge_duplicate_customers(
    spark: SparkSession, source: str, *, dataset: str | None = None
) -> DataFrame:
    """Merge accounts whose phone numbers differ only in punctuation, combining their sales and points.

    Returns each surviving account with the number of original accounts and sales it now covers.
    """
    target = open_working_dataset(spark, source, dataset)
    merged_accounts, change = merge_accounts_by_phone_digits(target.tables)
    target.commit(change)
    sale_counts = target.tables.sale.groupBy("customer_id").agg(
        F.expr("count(*) AS sale_count")
    )
    return merged_accounts.join(sale_counts, "customer_id", "left").select(
        "customer_id",
        "phone_number",
        "account_count",
        customer_type().alias("customer_type"),
        "member_name",
        "point",
        F.expr("coalesce(sale_count, 0) AS sale_count"),
    )


def merge_imported_customers(
    spark: SparkSession, source: str, *, dataset: str | None = None
) -> DataFrame:
    """Upsert the raw export's customers into the accounts by phone number, carrying over their points.

    Returns every account with its origin: existing, imported or both.
    """
    target = open_working_dataset(spark, source, dataset)
    with temporary_steps(spark):
        target.commit(
            upsert_customers(
                target.tables,
                _extract_imported_customers(read_export(spark, source, "import_row")),
            )
        )
    merged_tables = target.tables
    origins = (
        merged_tables[IMPORTED_CUSTOMER_IDS]
        .groupBy("customer_id")
        .agg(F.expr("bool_or(is_new) AS is_new"))
    )
    return merged_tables.accounts.join(origins, "customer_id", "left").selectExpr(
        "customer_id",
        "phone_number",
        "CASE is_new WHEN true THEN 'imported' WHEN false THEN 'both' ELSE 'existing' END AS origin",
        "is_member",
        "member_name",
        "point",
    )


def _extract_imported_customers(raw_df: DataFrame) -> DataFrame:
    """Return the export's valid customers with membership details, deduplicated by ID and then by phone number."""
    table_names = ["customer", "member"]
    valid_df = materialise(
        typed(parse_readable_rows(raw_df, tables=table_names), *table_names)
    ).where(
        "customer_id IS NOT NULL AND (phone_number IS NOT NULL OR (member_name IS NOT NULL AND point >= 0))"
    )
    deduplicated_df = first_row_per_key(
        valid_df, ["table_name", "customer_id"], "row_id"
    ).withColumnRenamed("customer_id", "imported_id")
    customers = deduplicated_df.where("table_name = 'customer'").select(
        "row_id", "imported_id", "phone_number"
    )
    members = deduplicated_df.where("table_name = 'member'").select(
        "imported_id", "member_name", "point"
    )
    return first_row_per_key(customers, ["phone_number"], "row_id").join(
        members, "imported_id", "left"
    )
