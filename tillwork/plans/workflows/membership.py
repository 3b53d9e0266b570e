"""Customer registration by phone number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.desks import MEMBERSHIP_WORKFLOW
from tillwork.plans.workflows.batches import run_workflow
from tillwork.sources.requests import MEMBER, NON_MEMBER


def register_members(
    spark: SparkSession, source: str, *, dataset: str | None = None
) -> DataFrame:
    """Process member registrations and return each outcome: created, converted or already_member."""
    return _run_registrations(spark, source, dataset, MEMBER)


def register_non_members(
    spark: SparkSession, source: str, *, dataset: str | None = None
) -> DataFrame:
    """Process non-member registrations. An existing member is never registered as a non-member.

    Returns each request's outcome: created, classified, already_non_member or already_member.
    """
    return _run_registrations(spark, source, dataset, NON_MEMBER).drop(
        "member_name", "point"
    )


def _run_registrations(
    spark: SparkSession, source: str, dataset: str | None, kind: str
) -> DataFrame:
    tables = run_workflow(
        MEMBERSHIP_WORKFLOW._replace(kinds=(kind,)), spark, source, dataset
    )
    return (
        tables[MEMBERSHIP_WORKFLOW.outcome_table]
        .where(F.col("kind") == kind)
        .drop("kind")
    )
