"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage preserves its input columns, regardless of their names; the last stage adds `epoch`.

Null and empty texts are never flagged as toxic or contaminated, but they are near-duplicates of each
other, so only one is kept. Duplicate rows are also reduced to one. Null doc_ids sort last, and a null
source is treated as a separate source. Texts are never truncated, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.llm.decontamination import drop_contaminated
from tillwork.llm.line_dedup import drop_shared_lines
from tillwork.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from tillwork.llm.near_dedup import drop_near_duplicates
from tillwork.llm.queries import (
    MAX_EPOCHS,
    MIX_SHARE,
    SOURCE_WEIGHTS,
    train_toxicity_model,
    read_table,
)
from tillwork.llm.toxicity import drop_toxic
from tillwork.runtime import new_scratch_path, temporary_steps


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled data in `sf_dir`."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each shared line only in the first document that contains it, and recompute n_chars if present."""
    deduped_df = drop_shared_lines(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (3-word shingle SimHash, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of words."""
    return apply_mix(
        docs,
        plan_mix(
            docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS
        ),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`.

    Each stage's output is written to shared scratch storage and read back, and its intermediate tables are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with temporary_steps(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
