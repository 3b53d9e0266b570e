"""64-bit SimHash document fingerprints and near-duplicate search by Hamming distance.

Each distinct term adds its weight to the bits that are set in its hash and subtracts it from the
others (Charikar, 2002). The search uses the permuted block tables of Manku, Jain and Das Sarma,
"Detecting near-duplicates for web crawling" (2007).

Only built-in DataFrame functions are used, so no Python runs on the executors.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.buckets import plan_pigeonhole_blocks, salt_buckets
from tillwork.operators.skew import lookup_join
from tillwork.runtime import materialise

FINGERPRINT_BITS = 64

# Scripts written without spaces are tokenised as one term per character.
_TERM_PATTERN = r"[\x{3040}-\x{9FFF}]|[\p{L}\p{M}\p{N}&&[^\x{3040}-\x{9FFF}]]+"
_BUCKET_ROWS = 32


def length_weight(term: Column) -> Column:
    """Weight a term by its length, capped at 12. Length is a proxy for rarity that needs no corpus statistics."""
    return F.least(F.length(term), F.lit(12))


def fingerprint_texts(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    weight: Callable[[Column], Column] = length_weight,
) -> DataFrame:
    """Return the `keep` columns and `fingerprint`, the SimHash of the full text as a 64-bit integer.

    The fingerprint depends only on the text, ignoring case and punctuation. Ties produce a 0 bit, so
    a null text or one without words has fingerprint 0. Rows are deduplicated on `keep` and text.
    Weights are aggregated map-side, so only their sums are shuffled.
    """
    aliases = [f"kept_{i}" for i in range(len(keep))]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    terms = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(_TERM_PATTERN), 0)
    )
    weighted_terms = (
        docs.select(*keep, text, F.xxhash64(text))
        .toDF(*aliases, "text", "content")
        .select(*aliases, "content", F.explode_outer(terms).alias("term"))
        .withColumn("hash", F.xxhash64("term"))
        .withColumn(
            "weight",
            F.coalesce(
                F.when(F.col("term").isNotNull(), weight(F.col("term"))), F.lit(0)
            ),
        )
    )
    bit_sums = [
        F.expr(f"sum(weight * (shiftright(hash, {bit}) & 1)) AS ayes_{bit}")
        for bit in range(FINGERPRINT_BITS)
    ]
    bit_weights = weighted_terms.groupBy(*aliases, "content").agg(
        F.sum("weight").alias("total"), *bit_sums
    )
    simhash_sql = " | ".join(
        f"IF(ayes_{bit} > total - ayes_{bit}, shiftleft(1L, {bit}), 0L)"
        for bit in range(FINGERPRINT_BITS)
    )
    return bit_weights.selectExpr(*aliases, simhash_sql).toDF(*keep, "fingerprint")


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def find_near_pairs(
    fingerprinted: DataFrame, radius: int = 3, part_rows: int = 512
) -> DataFrame:
    """Return (fingerprint, other, distance) for each pair of distinct fingerprints within `radius` bits, smaller first."""
    neighbours = _find_neighbours(
        _group_by_fingerprint(fingerprinted), radius, part_rows
    )
    pairs = neighbours.selectExpr(
        "fingerprint", "explode(near.fingerprint) AS other"
    ).where("fingerprint < other")
    return pairs.withColumn(
        "distance", hamming_distance(F.col("fingerprint"), F.col("other"))
    )


def count_neighbours(
    fingerprinted: DataFrame, radius: int = 3, part_rows: int = 512
) -> DataFrame:
    """Return (doc_id, fingerprint, n_near, first_near_id) for each input row.

    n_near is the number of other rows within `radius` bits. first_near_id is the smallest doc_id among
    those rows and the row itself. Both are null for a null fingerprint. Pairs are never expanded into
    rows, so large duplicate clusters do not inflate the output.
    """
    groups = _group_by_fingerprint(fingerprinted)
    neighbour_stats = _find_neighbours(groups, radius, part_rows).selectExpr(
        "fingerprint",
        "aggregate(near.holders, 0L, (sum, more) -> sum + more)",
        "array_min(near.first_id)",
    )
    totals = (
        groups.union(neighbour_stats)
        .groupBy("fingerprint")
        .agg(
            F.expr("sum(holders) - 1 AS n_near"),
            F.min("first_id").alias("first_near_id"),
        )
    )
    with_counts = lookup_join(
        fingerprinted.select("doc_id", "fingerprint"),
        materialise(totals),
        "fingerprint",
    )
    return with_counts.select("doc_id", "fingerprint", "n_near", "first_near_id")


def _group_by_fingerprint(fingerprinted: DataFrame) -> DataFrame:
    """Aggregate to (fingerprint, holders, first_id), so each distinct fingerprint is searched only once."""
    grouped = fingerprinted.where("fingerprint IS NOT NULL").groupBy("fingerprint")
    return materialise(
        grouped.agg(F.count("*").alias("holders"), F.min("doc_id").alias("first_id"))
    )


def _find_neighbours(groups: DataFrame, radius: int, part_rows: int) -> DataFrame:
    """Return (fingerprint, near) rows whose arrays together list each other group within `radius` bits exactly once.

    Each hash table buckets the fingerprints by a subset of the bit blocks. Skewed buckets are salted
    into parts of about `part_rows` rows, and a self-join produces one row for each pair of parts.
    """
    blocks, table_keys = plan_pigeonhole_blocks(
        FINGERPRINT_BITS, 1, radius, groups.count(), _BUCKET_ROWS
    )
    masks = [
        f"shiftleft(shiftrightunsigned(-1L, {FINGERPRINT_BITS - len(block)}), {block.start})"
        for block in blocks
    ]
    key_masks = (" | ".join(masks[i] for i in key_blocks) for key_blocks in table_keys)
    buckets = ", ".join(
        f"struct({i} AS no, fingerprint & ({key_mask}) AS bits)"
        for i, key_mask in enumerate(key_masks)
    )
    entries = groups.selectExpr(
        "struct(*) AS member", f"explode(array({buckets})) AS bucket"
    )
    parts = materialise(
        salt_buckets(entries, "bucket", "member", part_rows)
        .groupBy("bucket", "parts", "part")
        .agg(F.collect_list("member").alias("members"))
        .where("parts > 1 OR size(members) > 1")
    )
    replicated = parts.selectExpr(
        "bucket", "part", "explode(sequence(0, parts - 1)) AS other", "members"
    )
    part_pairs = replicated.join(
        replicated.toDF("bucket", "other", "part", "others").hint("merge"),
        ["bucket", "part", "other"],
    )

    # Deduplicate across tables: keep a pair only in the first table where it collides, i.e. it differs in every skipped block.
    skipped_masks = (
        ", ".join(masks[i] for i in range(key_blocks[-1]) if i not in key_blocks)
        for key_blocks in table_keys
    )
    skipped_by_table = f"array({', '.join(f'CAST(array({mask_list}) AS array<bigint>)' for mask_list in skipped_masks)})"
    diff_bits = "(member.fingerprint ^ candidate.fingerprint)"
    is_first_collision = (
        f"forall({skipped_by_table}[bucket.no], mask -> ({diff_bits} & mask) <> 0)"
    )
    is_near = f"bit_count({diff_bits}) <= {int(radius)} AND {diff_bits} <> 0 AND {is_first_collision}"
    probes = part_pairs.selectExpr("bucket", "others", "explode(members) AS member")
    return probes.selectExpr(
        "member.fingerprint", f"filter(others, candidate -> {is_near}) AS near"
    )
