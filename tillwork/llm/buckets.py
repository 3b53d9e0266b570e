"""Bucketing of similar fingerprints, with salting to keep each bucket small enough for one task."""

from itertools import combinations
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.operators.skew import lookup_join
from tillwork.runtime import materialise


def plan_pigeonhole_blocks(
    num_dims: int, bits_per_dim: float, radius: int, num_rows: int, bucket_rows: int
) -> tuple[list[range], list[tuple[int, ...]]]:
    """Split the dimensions into blocks, and return them with the block indices that form each hash table's key.

    Points that differ in at most `radius` dimensions match in all but at most `radius` blocks, so they
    share a key in at least one table. The block count is the smallest that gives about `bucket_rows`
    rows per bucket for `num_rows` random points with `bits_per_dim` bits per dimension. More blocks
    require more tables; the block count never affects recall.
    """
    if not 0 <= radius < num_dims:
        raise ValueError(f"the distance must be from 0 to {num_dims - 1}")
    min_key_fraction = log2(max(num_rows / bucket_rows, 1)) / (num_dims * bits_per_dim)
    num_blocks = next(
        (n for n in range(radius + 1, num_dims) if 1 - radius / n >= min_key_fraction),
        num_dims,
    )
    blocks = [
        range(i * num_dims // num_blocks, (i + 1) * num_dims // num_blocks)
        for i in range(num_blocks)
    ]
    return blocks, list(combinations(range(num_blocks), num_blocks - radius))


def salt_buckets(
    df: DataFrame, bucket_col: str, member_col: str, part_rows: int
) -> DataFrame:
    """Split buckets into parts of about `part_rows` rows, adding `parts` (the part count) and `part` (the salt).

    The salt is a hash of `member_col`, so it is deterministic across task retries. `df` is read twice.
    """
    part_counts = df.groupBy(bucket_col).agg(
        F.ceil(F.count("*") / part_rows).cast("int").alias("parts")
    )
    skewed_buckets = materialise(part_counts.where("parts > 1").hint("rebalance"))
    with_part_counts = lookup_join(df, skewed_buckets, bucket_col).fillna({"parts": 1})
    return with_part_counts.withColumn("part", F.pmod(F.hash(member_col), "parts"))
