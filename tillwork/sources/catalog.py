"""Read and write the model tables in a Spark catalog database, bucketed for analytics.

Joining sales to their lines, or grouping lines into baskets, is the largest shuffle in most
analyses. Bucketing the tables by sale_id avoids both shuffles.
"""

from functools import partial

from pyspark.sql import SparkSession

from tillwork.errors import MissingTablesError
from tillwork.model import MODEL, REQUIRED_TABLES
from tillwork.runtime import run_concurrently
from tillwork.tables import Tables

# A source with this prefix refers to a catalog database rather than a folder.
CATALOG_PREFIX = "catalog:"

_BUCKETED_BY_SALE = ("sale", "sale_detail")


def load_catalog_tables(spark: SparkSession, database: str) -> Tables:
    """Load the model tables from `database`. Raises `MissingTablesError` if required tables are missing."""
    existing_tables = {
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {database}")
        .where("NOT isTemporary")
        .collect()
    }
    if missing := [name for name in REQUIRED_TABLES if name not in existing_tables]:
        raise MissingTablesError(database, missing)
    return Tables(
        spark,
        {
            name: partial(spark.table, f"{database}.{name}")
            for name in MODEL
            if name in existing_tables
        },
    )


def save_to_catalog(tables: Tables, database: str, num_buckets: int) -> None:
    """Create the model tables in an existing database. The tables must not already exist."""

    def save_table(name: str) -> None:
        writer = tables[name].write
        if name in _BUCKETED_BY_SALE:
            # With one task per bucket, each bucket is a single sorted file.
            writer = (
                tables[name]
                .repartition(num_buckets, "sale_id")
                .write.bucketBy(num_buckets, "sale_id")
                .sortBy("sale_id")
            )
        writer.saveAsTable(f"{database}.{name}", "parquet")

    run_concurrently(tables.spark, {name: partial(save_table, name) for name in MODEL})
