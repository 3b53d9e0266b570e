"""Group near-duplicate documents by SimHash and keep one document per group."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillwork.llm.components import find_connected_components
from tillwork.llm.pivots import find_near_edges
from tillwork.llm.rows import deduplicate_by_key, pack_rows, row_key, text_bytes
from tillwork.llm.workers import prepare_workers
from tillwork.operators.skew import lookup_join
from tillwork.runtime import materialise

# Matches the seed of Spark's built-in xxhash64.
_SEED = 42


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the XXH64 hash of every space-joined shingle of `shingle_words` words, including duplicates.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer words yields one
    shingle, and a text with no words yields none.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group near-duplicates and return doc_id, fingerprint (64 bits), component_id, root and key per row.

    A fingerprint bit is set if it is set in over half the hashes from `hash_shingles`. Fingerprints are
    connected if their Hamming distance is at most `max_distance`. component_id is the smallest doc_id in
    the row's connected component, and is null only if all its doc_ids are null. `root` is the group's
    smallest fingerprint, which identifies the group even when doc_ids are not unique.

    Texts without words, including nulls, get fingerprint 0 and are matched like any other. Fingerprints
    are deduplicated before the search, so exact duplicates add no search cost.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(hash_shingles(text, shingle_words))
                for text in texts.to_pylist()
            ],
            pa.int64(),
        )

    doc_fingerprints = materialise(
        docs.select(row_key(), simhash(text_bytes()).alias("fingerprint"))
    )
    distinct_fingerprints = materialise(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("key.doc_id").alias("first_id")
        )
    )
    roots = find_connected_components(
        find_near_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = materialise(
        distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    with_components = lookup_join(
        doc_fingerprints,
        materialise(lookup_join(with_roots.drop("first_id"), component_ids, "root")),
        "fingerprint",
    )
    return with_components.select(
        "key.doc_id", "fingerprint", "component_id", "root", "key"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, choosing the smallest doc_id.

    Identical rows are also reduced to one. A null doc_id is chosen only if the group has no non-null doc_id.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    representative_keys = (
        groups.where("doc_id <=> component_id")
        .groupBy("root")
        .agg(F.min("key").alias("key"))
    )
    return (
        deduplicate_by_key(pack_rows(docs))
        .join(representative_keys, "key", "left_semi")
        .select("row.*")
    )


def _compute_simhash(hashes: np.ndarray) -> int:
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()
