"""Row keys and helpers for joining results back to documents without column name collisions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Computed and stored keys must have identical types. Otherwise a join would add a cast and an extra shuffle.
KEY_TYPE = "struct<doc_id: bigint, content: bigint>"


def row_key(*extra_cols: str) -> Column:
    """Build the `key` column from doc_id and a hash of the text and `extra_cols`.

    The hash distinguishes rows with duplicate or null ids. Using a struct makes the join key null-safe.
    """
    return (
        F.struct("doc_id", F.xxhash64("text", *extra_cols)).cast(KEY_TYPE).alias("key")
    )


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def pack_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return (key, row), nesting all columns of `docs` in `row` to avoid collisions with helper columns."""
    return docs.select(row_key(*extra_cols), F.struct("*").alias("row"))


def deduplicate_by_key(packed_rows: DataFrame) -> DataFrame:
    """Deterministically keep one `pack_rows` row per key. Duplicates within a partition are dropped pre-shuffle."""
    tiebreaker = F.col("row").dropFields("text").cast("string")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    return packed_rows.withColumn("place", row_number).where("place = 1").drop("place")
