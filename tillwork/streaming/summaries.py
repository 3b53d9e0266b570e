"""Incremental aggregation of batch metrics into stored summary tables."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.runtime import materialise
from tillwork.sources.dataset import DataSet
from tillwork.tables import PERIOD_COLUMN


def collect_distinct_periods(df: DataFrame, period: Column) -> list[date]:
    """Collect the distinct periods to the driver. Periods are calendar dates, so the result stays small."""
    return [row[0] for row in df.select(period).distinct().collect()]


def merge_summary(
    dataset: DataSet,
    table: str,
    batch_metrics: DataFrame,
    aggregations: Mapping[str, str],
    period: Column,
) -> DataFrame:
    """Merge `batch_metrics` with the stored `table` and return the affected period partitions.

    `aggregations` maps each measure to its aggregate function; all other columns form the grouping key.
    The result can be passed to `Change.replace_periods`. Other partitions are neither read nor written.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        group_columns = [column for column in df.columns if column not in aggregations]
        return df.groupBy(group_columns).agg(
            *(
                F.expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func in aggregations.items()
            )
        )

    summary = aggregate(batch_metrics)
    if table in dataset:
        batch_summary = materialise(summary)
        summary = aggregate(
            batch_summary.unionByName(
                dataset.periods(table, collect_distinct_periods(batch_summary, period))
            )
        )
    return summary.withColumn(PERIOD_COLUMN, period)
