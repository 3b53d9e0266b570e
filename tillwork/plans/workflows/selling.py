"""Batch checkout, plus backfills of loyalty points and sale totals for imported sales history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.retail import line_amount
from tillwork.operators.accounts import points_statement
from tillwork.operators.desks import CHECKOUT_WORKFLOW
from tillwork.operators.frames import filter_new_keys
from tillwork.plans.workflows.batches import run_workflow
from tillwork.runtime import materialise, temporary_steps
from tillwork.sources.dataset import open_working_dataset
from tillwork.tables import Change

POINTS_STATEMENT = "points_statement"
CREDITED_SALES = "credited_sales"
CORRECTED_TOTALS = "corrected_totals"


def checkout_batch(
    spark: SparkSession, source: str, *, dataset: str | None = None
) -> DataFrame:
    """Check out the request log's carts: post sales, reduce stock, create customers and credit points.

    Returns each cart's outcome: unknown_store, too_large, empty_cart or sold.
    """
    return run_workflow(CHECKOUT_WORKFLOW, spark, source, dataset)[
        CHECKOUT_WORKFLOW.outcome_table
    ].select(
        "request_id",
        "outcome",
        "sale_id",
        "customer_id",
        "line_count",
        "total_amount",
        "points_earned",
    )


def accrue_points(
    spark: SparkSession, source: str, *, dataset: str | None = None
) -> DataFrame:
    """Credit members 1% of each imported sale, and return every member's points statement.

    Sales already credited by an earlier run or by checkout are skipped; all others are credited,
    regardless of their ID. If there are no new sales, the previous statement is returned.
    """
    working_dataset = open_working_dataset(spark, source, dataset)
    tables = working_dataset.tables
    with temporary_steps(spark):
        sales_df = tables.sale
        if CREDITED_SALES in tables:
            sales_df = materialise(
                filter_new_keys(sales_df, tables[CREDITED_SALES], "sale_id")
            )
        if POINTS_STATEMENT not in tables or not sales_df.isEmpty():
            credited_sales_change = Change(
                append={CREDITED_SALES: sales_df.select("sale_id")}
            )
            if CHECKOUT_WORKFLOW.outcome_table in tables:
                sales_df = sales_df.join(
                    tables[CHECKOUT_WORKFLOW.outcome_table].where(
                        "sale_id IS NOT NULL"
                    ),
                    "sale_id",
                    "left_anti",
                )
            statement_df = materialise(points_statement(tables.member, sales_df))
            members_df = statement_df.selectExpr(
                "customer_id", "member_name", "point_after AS point"
            )
            working_dataset.commit(
                credited_sales_change
                | Change(replace={"member": members_df, POINTS_STATEMENT: statement_df})
            )
    return working_dataset.tables[POINTS_STATEMENT].drop("member_name")


def recompute_sale_totals(
    spark: SparkSession, source: str, *, dataset: str | None = None
) -> DataFrame:
    """Recompute each sale's total from its lines and flag mismatches. Only mismatched sales are written."""
    working_dataset = open_working_dataset(spark, source, dataset)
    tables = working_dataset.tables
    sales_df = tables.sale.withColumnRenamed("total_amount", "old_total")
    totals_df = tables.sale_detail.groupBy("sale_id").agg(
        F.sum(line_amount()).alias("total_amount")
    )
    with temporary_steps(spark):
        comparison_df = sales_df.join(totals_df, "sale_id", "left").fillna(
            0, "total_amount"
        )
        mismatched_df = materialise(
            comparison_df.where("old_total IS DISTINCT FROM total_amount")
        )
        corrections_df = mismatched_df.select("sale_id", "old_total", "total_amount")
        working_dataset.commit(
            Change(
                patch={"sale": mismatched_df},
                replace={CORRECTED_TOTALS: corrections_df},
            )
        )
    return sales_df.join(
        working_dataset.tables[CORRECTED_TOTALS].drop("old_total"), "sale_id", "left"
    ).selectExpr(
        "sale_id",
        "old_total",
        "nvl(total_amount, old_total) AS total_amount",
        "total_amount IS NOT NULL AS changed",
    )
