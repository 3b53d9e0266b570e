"""Batch execution of a workflow over the request log."""

from pyspark.sql import SparkSession

from tillwork.operators.desks import Workflow
from tillwork.runtime import temporary_steps
from tillwork.sources.dataset import open_working_dataset
from tillwork.sources.export import read_export
from tillwork.tables import Tables


def run_workflow(
    workflow: Workflow, spark: SparkSession, source: str, dataset: str | None
) -> Tables:
    """Apply the workflow's unprocessed requests from the request log in `source`, and return the committed tables."""
    target = open_working_dataset(spark, source, dataset)
    with temporary_steps(spark):
        target.commit(
            workflow.handle(target.tables, read_export(spark, source, "request_log"))
        )
    return target.tables
