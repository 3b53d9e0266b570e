"""Find near-duplicate sets with MinHash locality-sensitive hashing (LSH), avoiding an all-pairs comparison."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.operators.skew import lookup_join
from tillwork.runtime import materialise

# The probability of missing a pair right at the similarity threshold. It is lower for more similar pairs.
FALSE_NEGATIVE_RATE = 0.005

# Approximate upper bound on the similarity of unrelated stores' assortments, since all carry staple products.
_BACKGROUND_SIMILARITY = 0.25

# Large groups are split into blocks of about this many members, which are joined in separate tasks.
_BLOCK_SIZE = 200


def find_similar_sets(memberships: DataFrame, min_percent: int) -> DataFrame:
    """Return owner_a < owner_b, shared_count and similarity for similar sets, given distinct (owner, element) rows.

    A pair is similar if its Jaccard similarity is at least `min_percent` percent. Identical sets
    are deduplicated first. MinHash LSH then generates candidate pairs, and each is verified
    exactly: reported values are never estimates, but a pair may be missed (`FALSE_NEGATIVE_RATE`).
    """
    if not 0 < min_percent <= 100:
        raise ValueError("the least similarity must be from 1 to 100 percent")
    owner_sets = materialise(
        memberships.groupBy("owner")
        .agg(F.expr("sort_array(collect_list(element)) AS elements"))
        .selectExpr("*", "sha2(to_json(elements), 256) AS digest")
    )
    # Each distinct set is identified by its smallest owner id.
    distinct_sets = materialise(
        owner_sets.groupBy("digest").agg(
            F.expr("min(owner) AS set_id"),
            F.expr("count(*) AS owner_count"),
            F.expr("first(elements) AS elements"),
        )
    )
    similar_pairs = (
        _find_candidate_pairs(
            _compute_lsh_buckets(
                distinct_sets,
                *_choose_lsh_params(distinct_sets.count(), min_percent / 100),
            )
        )
        .unionByName(
            distinct_sets.where("owner_count > 1").selectExpr(
                "set_id AS set_a", "set_id AS set_b"
            )
        )
        .join(
            distinct_sets.selectExpr("set_id AS set_a", "elements AS elements_a"),
            "set_a",
        )
        .join(
            distinct_sets.selectExpr(
                "set_id AS set_b", "elements AS elements_b", "owner_count"
            ),
            "set_b",
        )
        .selectExpr(
            "set_a",
            "set_b",
            "owner_count",
            "BIGINT(size(array_intersect(elements_a, elements_b))) AS shared_count",
            "size(elements_a) + size(elements_b) - shared_count AS either_count",
        )
        .where(f"shared_count * 100 >= either_count * {min_percent:d}")
    )
    return _expand_to_owner_pairs(
        similar_pairs,
        lookup_join(
            owner_sets.drop("elements"),
            distinct_sets.drop("elements"),
            "digest",
            "inner",
        ),
    )


def _choose_lsh_params(set_count: int, min_similarity: float) -> tuple[int, int]:
    """Return the number of bands and the number of hashes per band.

    The band size grows with the number of sets, to limit the false positive candidates per set.
    """
    band_size = max(
        math.ceil(math.log(set_count + 1) / -math.log(_BACKGROUND_SIMILARITY)), 4
    )
    collision_prob = min_similarity**band_size
    return (
        math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    ), band_size


def _compute_lsh_buckets(sets: DataFrame, num_bands: int, band_size: int) -> DataFrame:
    """Return one (set_id, bucket) row per set and band."""

    def hash_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = (
            np.random.default_rng(0).integers(
                2**64, size=(num_bands, band_size), dtype=np.uint64
            )
            | 1
        )
        for batch in batches:
            hashes = batch["hashes"].flatten().to_numpy().view(np.uint64)
            sizes = batch["hashes"].value_lengths().to_numpy()
            offsets = np.cumsum(sizes) - sizes
            for band in multipliers:
                bucket = np.zeros(len(batch), np.uint64)
                for multiplier in band:
                    bucket = (
                        bucket + np.minimum.reduceat(hashes * multiplier, offsets)
                    ) * multiplier
                yield pa.record_batch(
                    [batch["set_id"], bucket.view(np.int64)], ["set_id", "bucket"]
                )

    hashed_sets = sets.selectExpr(
        "set_id", "transform(elements, element -> xxhash64(element)) AS hashes"
    )
    return materialise(
        hashed_sets.mapInArrow(hash_bands, "set_id bigint, bucket bigint")
    )


def _find_candidate_pairs(buckets: DataFrame) -> DataFrame:
    """Return the distinct pairs set_a < set_b that share a bucket."""
    collisions = lookup_join(
        buckets,
        materialise(buckets.groupBy("bucket").count().where("count > 1")),
        "bucket",
        "inner",
    )
    replicated = collisions.selectExpr(
        "bucket", _explode_blocks_sql("count"), "set_id AS set_a"
    )
    salted = collisions.selectExpr(
        "bucket", _assign_block_sql("set_id", "count"), "set_id AS set_b"
    )
    pairs = replicated.join(salted.hint("merge"), ["bucket", "block"]).where(
        "set_a < set_b"
    )
    return pairs.select("set_a", "set_b").distinct()


def _expand_to_owner_pairs(set_pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand set pairs, which must include the owner_count of set_b, into owner pairs."""
    left_owners = set_pairs.join(
        owners.selectExpr("set_id AS set_a", "owner AS visitor"), "set_a"
    )
    right_owners = owners.selectExpr(
        "set_id AS set_b",
        _assign_block_sql("owner", "owner_count"),
        "owner AS resident",
    )
    return (
        left_owners.selectExpr("*", _explode_blocks_sql("owner_count"))
        .join(right_owners.hint("merge"), ["set_b", "block"])
        .where("set_a <> set_b OR visitor < resident")
        .selectExpr(
            "least(visitor, resident) AS owner_a",
            "greatest(visitor, resident) AS owner_b",
            "shared_count",
            "shared_count / either_count AS similarity",
        )
    )


def _assign_block_sql(member: str, group_size: str) -> str:
    return f"pmod(xxhash64({member}), ceil({group_size} / {_BLOCK_SIZE})) AS block"


def _explode_blocks_sql(group_size: str) -> str:
    return f"explode(sequence(0, ceil({group_size} / {_BLOCK_SIZE}) - 1)) AS block"
