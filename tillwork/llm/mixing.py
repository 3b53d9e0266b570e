"""Mix data sources to target weights using weighted sampling without replacement.

Each source's target is filled with full epochs first. For the remainder, each document gets an
exponential sampling key divided by its quality (Efraimidis and Spirakis, 2006). Documents are sorted by
that key within their source and selected while the running total of their sizes fits the target.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.rows import deduplicate_by_key, pack_rows, row_key
from tillwork.operators.sequencing import assign_ids, running_total_over_slices
from tillwork.operators.skew import range_partition_groups, lookup_join
from tillwork.runtime import materialise

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Digits and ASCII symbols that are rare in prose.
_NON_PROSE_PATTERN = r"[!#-&*+/-9<->@\[-`{-~]"
_MIN_QUALITY = 1e-9


def word_count() -> Column:
    """Count the words in `text`, split on ASCII whitespace. Null counts as 0."""
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD_PATTERN)).cast(
        "bigint"
    )


def prose_quality() -> Column:
    """Score `text` by its ratio of digits and symbols: 1 for plain prose, falling to 0.5 at a ratio of 5%."""
    non_prose_ratio = F.try_divide(
        F.regexp_count("text", F.lit(_NON_PROSE_PATTERN)), F.octet_length("text")
    )
    return 1 / (1 + 20 * non_prose_ratio)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning `cycle` round-robin to sources sorted by code point, nulls last."""
    sources = assign_ids(
        docs.select("source").distinct(),
        "place",
        [F.asc_nulls_last("source")],
        after=-1,
    ).rows
    weight = F.get(
        F.lit([float(value) for value in cycle]),
        (F.col("place") % len(cycle)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 2.0,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each (doc_id, text, source) row to include in the mix.

    The budget, `share` times the corpus size, is split across sources by `weights`, a table of (source,
    weight). Each target is capped at `max_epochs` times the source's size, and the excess is redistributed
    by weight. Documents are never split, so a source misses its target by at most half a document. `size`
    and `quality` are expressions over `docs`, defaulting to `word_count` and `prose_quality`.

    Returns doc_id, size, source_size, target, taken (size times copies), copies, source and key.
    The result depends on `seed` but not on partitioning. A null source is treated as a regular source.
    Sources without a positive weight get zero copies, and multiple weights for one source are summed. A null
    size counts as 0. Rows without a positive quality are sampled last. Duplicate rows count separately.
    """
    if share < 0 or max_epochs < 0:
        raise ValueError("share and max_epochs must not be negative")
    size = word_count() if size is None else size
    quality = prose_quality() if quality is None else quality
    doc_stats = materialise(
        docs.select(
            row_key("source"),
            F.struct("source").alias("origin"),
            F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
            F.greatest(
                F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(_MIN_QUALITY)
            ).alias("quality"),
        )
    )
    uniform = (F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 12) + 0.5) / 2**52
    with_sampling_keys = doc_stats.withColumn(
        "draw", -F.log(uniform) / F.col("quality")
    ).drop("quality")
    with_targets = lookup_join(
        with_sampling_keys,
        _compute_source_targets(doc_stats, weights, share, max_epochs),
        "origin",
    )

    # Range-partition each source so that even the largest is sorted and summed across many tasks.
    group_cols = ["origin"]
    order_cols = ["draw", "key", "size"]
    with_totals = running_total_over_slices(
        range_partition_groups(with_targets, group_cols, order_cols),
        "reached",
        "size",
        group_cols,
        order_cols,
    )
    full_epochs_sql = "coalesce(floor(try_divide(target, source_size)), 0)"
    copies_sql = f"{full_epochs_sql} + IF(reached - size / 2 < target - {full_epochs_sql} * source_size, 1, 0)"
    return with_totals.withColumn("copies", F.expr(copies_sql)).selectExpr(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "origin.source",
        "key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row of `docs` according to a plan from `plan_mix`.

    The `epoch` column numbers each row's copies from 1, overwriting any existing column of that name.
    Rows with the same doc_id, text and source are treated as copies of one row.
    """
    copies_per_key = (
        plan.where("copies > 0").groupBy("key").agg(F.sum("copies").alias("copies"))
    )
    sampled = deduplicate_by_key(pack_rows(docs, "source")).join(copies_per_key, "key")
    repeated = sampled.select(
        "row", F.explode(F.sequence(F.lit(1), "copies")).alias("epoch")
    )
    return repeated.select(
        F.col("row").withField("epoch", F.col("epoch")).alias("row")
    ).select("row.*")


def _compute_source_targets(
    doc_stats: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Return (origin, source_size, target) by water-filling: raise the size per unit weight until the budget is used."""
    valid_weights = weights.where("weight > 0 AND NOT isnan(weight)")
    source_weights = valid_weights.groupBy(F.struct("source").alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = doc_stats.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = materialise(
        source_sizes.join(source_weights, "origin", "left").fillna({"weight": 0.0})
    )
    max_target = F.col("source_size") * float(max_epochs)
    size_per_weight = 0.0
    while True:
        is_capped = max_target <= size_per_weight * F.col("weight")
        remaining_budget = F.sum("source_size") * float(share) - F.sum(
            F.when(is_capped, max_target).otherwise(0.0)
        )
        (next_size_per_weight,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            return sources.select(
                "origin",
                "source_size",
                F.least(max_target, size_per_weight * F.col("weight")).alias("target"),
            )
        size_per_weight = next_size_per_weight
