"""Jobs that import another chain's raw export."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.errors import ConstraintViolationError
from tillwork.model import DEFAULT_NOW, MODEL
from tillwork.operators.frames import first_row_per_key
from tillwork.operators.screening import LOADED, validate_rows
from tillwork.operators.sequencing import assign_ids
from tillwork.operators.skew import lookup_join
from tillwork.runtime import materialise, temporary_steps
from tillwork.sources.dataset import open_target_dataset, open_working_dataset
from tillwork.sources.export import read_export
from tillwork.sources.raw_rows import parse_rows, parse_readable_rows, typed
from tillwork.tables import Change

QUARANTINE = "quarantine"
IMPORTED_SALE_IDS = "imported_sale_ids"


def import_raw_export(
    spark: SparkSession,
    source: str,
    *,
    dataset: str | None = None,
    strict: bool = False,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Overwrite a dataset with the valid rows of the raw export, and return each row's outcome.

    Invalid rows are written to the `quarantine` table with their payload and rejection reason. If
    `strict`, any invalid row raises `ConstraintViolationError` instead, and nothing is committed.
    """
    raw_df = read_export(spark, source, "import_row")
    target = open_target_dataset(spark, dataset)
    with temporary_steps(spark):
        # Sort by table_name so that each table's write can skip the pages holding other tables' rows.
        validated_df = materialise(
            validate_rows(parse_rows(raw_df, now)).sortWithinPartitions("table_name")
        )
        rejected_df = validated_df.where(F.col("outcome") != LOADED).selectExpr(
            "row_id", "outcome AS reason"
        )
        if strict and (
            counts_by_reason := dict(rejected_df.groupBy("reason").count().collect())
        ):
            raise ConstraintViolationError(counts_by_reason)
        valid_df = validated_df.where(F.col("outcome") == LOADED)
        tables = {name: typed(valid_df, name) for name in MODEL} | {
            QUARANTINE: raw_df.join(rejected_df, "row_id")
        }
        target.commit(Change(replace=tables), afresh=True)
    outcomes_df = raw_df.join(
        target.tables[QUARANTINE].select("row_id", "reason"), "row_id", "left"
    )
    return outcomes_df.selectExpr(
        "row_id", "target_table", f"coalesce(reason, '{LOADED}') AS outcome"
    )


def apply_defaults(
    spark: SparkSession, source: str, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Fill in defaults for omitted points, totals and dates in raw rows, preserving explicit nulls."""
    table_names = [
        name
        for name, table in MODEL.items()
        if any(field.default is not None for field in table.fields)
    ]
    return typed(
        parse_readable_rows(read_export(spark, source, "import_row"), now, table_names),
        *table_names,
    ).select(
        "row_id",
        "table_name",
        "point",
        "total_amount",
        "sale_date",
        "order_date",
        "defaulted_count",
    )


def assign_sale_ids(
    spark: SparkSession,
    source: str,
    *,
    dataset: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Assign new sale IDs to the raw export's sales and their lines, in date order after the last used ID.

    The IDs are reserved in the dataset, so later imports and checkouts cannot reuse them.
    """
    target = open_working_dataset(spark, source, dataset)
    table_names = ["sale", "sale_detail"]
    parsed_df = typed(
        parse_readable_rows(read_export(spark, source, "import_row"), now, table_names),
        *table_names,
    )
    with temporary_steps(spark):
        sale_rows = materialise(
            parsed_df.selectExpr(
                "row_id", "table_name", "sale_id AS old_sale_id", "sale_date"
            )
        )
        headers, last_id = assign_ids(
            first_row_per_key(
                sale_rows.where("table_name = 'sale' AND old_sale_id IS NOT NULL"),
                ["old_sale_id"],
                "row_id",
            ),
            "new_sale_id",
            [F.asc_nulls_last("sale_date"), "old_sale_id"],
            target.tables.last_id("sale"),
        )
        id_mapping = headers.select("old_sale_id", "new_sale_id")
        lines = lookup_join(
            sale_rows.where("table_name = 'sale_detail'"),
            id_mapping,
            "old_sale_id",
            "inner",
        )
        assigned_ids = headers.unionByName(lines).select(
            "row_id", "table_name", *id_mapping.columns
        )
        target.commit(
            Change(
                replace={IMPORTED_SALE_IDS: assigned_ids}, last_ids={"sale": last_id}
            )
        )
    return target.tables[IMPORTED_SALE_IDS]
