"""Benchmark decontamination: find benchmark passages in a corpus and drop documents with too much overlap.

`benchmark` has the columns item_id and text. A window is an n-gram of `window_words` words from an
item; a shorter, non-empty item counts as a single window. Windows are looked up in the corpus's
positional index, so matching ignores case and punctuation.
"""

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwork.llm.postings import (
    Phrases,
    build_index,
    get_indexed_documents,
    search_segment,
)
from tillwork.llm.rows import KEY_TYPE, pack_rows, text_bytes
from tillwork.llm.workers import prepare_workers
from tillwork.operators.skew import lookup_join
from tillwork.runtime import materialise

# Target amount of benchmark text per broadcast.
BLOCK_BYTES = 2 * 2**20


def find_contaminated_spans(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (doc_id, item_id, start, end, key) for each maximal span of words covered by an item's windows.

    Word offsets are zero-based and `end` is exclusive. A window can match with up to `slop` extra
    words between its own. item_id is cast to a string. Duplicate documents or items do not produce
    duplicate spans.

    The benchmark is broadcast in blocks of about `block_bytes`, with one index scan per block.
    """
    if window_words < 1 or slop < 0:
        raise ValueError(
            "a window needs at least one word, and slop must not be negative"
        )
    spark = index.sparkSession
    prepare_workers(spark)
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    (total_bytes,) = items.agg(F.sum(F.length("text"))).first()
    num_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    span_dfs = [
        _search_index(index, items.where(block_id == i).toArrow(), window_words, slop)
        for i in range(num_blocks)
    ]
    return (
        reduce(DataFrame.union, span_dfs)
        .distinct()
        .select("key.doc_id", "item_id", "start", "end", "key")
    )


def measure_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    slop: int = 0,
    threshold_denominator: int = 20,
) -> DataFrame:
    """Return (doc_id, n_words, n_hit, item_ids, contaminated, key) for each indexed row.

    n_hit is the number of words covered by any window match, and item_ids lists the matching items,
    sorted as strings. A document is contaminated if it has a match and n_hit / n_words is at least
    1 / `threshold_denominator`. A null text has zero words. Items with a null id count towards n_hit
    but are omitted from item_ids.
    """
    preceding_spans = (
        Window.partitionBy("key")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding_spans)), F.lit(0)
    )
    hits = materialise(
        find_contaminated_spans(index, benchmark, window_words, slop)
        .withColumn("newly_hit", newly_covered)
        .groupBy("key")
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return lookup_join(get_indexed_documents(index), hits, "key").selectExpr(
        "key.doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        f"coalesce({int(threshold_denominator)} * n_hit >= n_words, false) AS contaminated",
        "key",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    slop: int = 0,
    threshold_denominator: int = 20,
) -> DataFrame:
    """Drop the rows of `docs` flagged by `measure_contamination`. Null and empty texts are always kept."""
    report = measure_contamination(
        build_index(docs), benchmark, window_words, slop, threshold_denominator
    )
    contaminated_keys = materialise(
        report.where("contaminated").select("key").distinct()
    )
    return lookup_join(pack_rows(docs), contaminated_keys, "key", "left_anti").select(
        "row.*"
    )


def _search_index(
    index: DataFrame, items: pa.Table, window_words: int, slop: int
) -> DataFrame:
    item_ids, texts = (column.combine_chunks() for column in items.columns)
    broadcast_phrases = index.sparkSession.sparkContext.broadcast(
        Phrases.of(item_ids, texts, window_words)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_struct_array():
                yield search_segment(segment, broadcast_phrases.value, slop)

    spans = materialise(
        index.mapInArrow(
            search_partition,
            f"key {KEY_TYPE}, item_id string, start bigint, end bigint",
        )
    )
    broadcast_phrases.destroy()
    return spans
