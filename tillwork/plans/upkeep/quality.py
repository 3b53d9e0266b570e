"""Data quality checks for model constraints and business rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.retail import line_amount
from tillwork.model import MODEL
from tillwork.operators import raw_checks
from tillwork.operators.frames import union_all
from tillwork.operators.integrity import find_violations
from tillwork.operators.skew import lookup_join
from tillwork.runtime import materialise, create_local_df, temporary_steps
from tillwork.sources.dataset import Source, is_folder, open_tables, open_stored_dataset
from tillwork.sources.export import export_path, read_export
from tillwork.sources.files import Folder
from tillwork.sources.raw_rows import parse_readable_rows, typed
from tillwork.tables import Tables


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Find nulls in the key and required columns of the raw export's parseable rows."""
    null_columns_expr = f"explode({raw_checks.null_columns_sql()}) AS column_name"
    return _read_parsed_rows(spark, source).selectExpr(
        "row_id", "table_name", null_columns_expr
    )


def check_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Find out-of-range values in the raw export: negative stock, prices, points or totals, and quantities below 1."""
    return _read_parsed_rows(spark, source).selectExpr(
        "row_id", "table_name", f"inline({raw_checks.out_of_range_sql()})"
    )


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate primary keys, brand names and customer phone numbers in the raw export."""
    return (
        raw_checks.extract_unique_keys(_read_parsed_rows(spark, source))
        .groupBy("table_name", "rule", "row_key")
        .agg(F.expr("count(*) AS row_count"), F.expr("min(row_id) AS first_row_id"))
        .where("row_count > 1")
    )


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find foreign keys in the raw export that match no parseable row in their parent table."""
    parsed_df = materialise(_read_parsed_rows(spark, source))
    return raw_checks.find_foreign_key_violations(
        parsed_df, raw_checks.extract_parent_keys(parsed_df).distinct()
    )


def check_dataset(spark: SparkSession, source: Source) -> DataFrame:
    """Return each violated model constraint with its row count, or no rows if the typed tables are valid.

    The model tables are reported as the dataset `records`. If the folder also has a raw export, its
    parseable rows are checked separately, as `import`. Raises `MissingTablesError` if required tables
    are missing from storage.
    """
    tables_by_label = {"records": open_tables(spark, source)}
    with temporary_steps(spark):
        if is_folder(source):
            open_stored_dataset(spark, source).require_model()
            if Folder(spark, export_path(source, "import_row")).exists():
                parsed_df = materialise(
                    _read_parsed_rows(spark, source), by="table_name"
                )
                tables_by_label["import"] = Tables.of(
                    spark, {name: typed(parsed_df, name) for name in MODEL}
                )
        violations = [
            (label, *violation)
            for label, tables in tables_by_label.items()
            for violation in find_violations(tables)
        ]
    schema = "dataset string, table_name string, rule string, column_name string, complaint string, row_count bigint"
    return create_local_df(spark, violations, schema).drop("complaint")


def audit_business_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Find records that violate business rules enforced only by the workflows, not by model constraints."""
    tables = open_tables(spark, source)
    line_totals = tables.sale_detail.groupBy("sale_id").agg(
        F.sum(line_amount()).alias("worth")
    )
    lines_without_offer = lookup_join(
        tables.order_lines,
        tables.product_supplier,
        ["supplier_id", "barcode_number"],
        "left_anti",
    )
    orders_with_lines = tables.purchase_order_detail.select("order_id").distinct()
    orders = tables.purchase_order.withColumnRenamed("supplier_id", "ordered_from")
    return union_all(
        [
            _find_rule_violations(
                tables.accounts,
                "customer_id",
                both_subtypes="is_member AND is_non_member",
                no_subtype="NOT (is_member OR is_non_member)",
            ),
            _find_rule_violations(
                tables.sale.join(line_totals, "sale_id", "left"),
                "sale_id",
                sale_without_lines="worth IS NULL",
                total_mismatch="total_amount <> coalesce(worth, 0)",
            ),
            _find_rule_violations(
                orders.join(orders_with_lines, "order_id", "left_anti"),
                "order_id",
                order_without_lines="true",
            ),
            _find_rule_violations(
                lines_without_offer.select("order_id").distinct(),
                "order_id",
                line_not_offered="true",
            ),
            _find_rule_violations(
                tables.supply_record.groupBy("order_id").count(),
                "order_id",
                received_twice="count > 1",
            ),
            _find_rule_violations(
                lookup_join(tables.supply_record, orders, "order_id", "inner"),
                "receipt_id",
                other_supplier="supplier_id <> ordered_from",
                received_before_ordered="supplied_at < order_date",
            ),
        ]
    )


def _read_parsed_rows(spark: SparkSession, source: str) -> DataFrame:
    return parse_readable_rows(read_export(spark, source, "import_row"))


def _find_rule_violations(df: DataFrame, id_column: str, **rules: str) -> DataFrame:
    """Return one (rule, record_id) row per violation. `rules` maps rule names to SQL violation conditions."""
    checks_sql = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in rules.items()
    )
    check_results = df.selectExpr(
        f"explode(array({checks_sql})) AS rule", f"{id_column} AS record_id"
    )
    return check_results.where("rule IS NOT NULL")
