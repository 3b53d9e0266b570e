"""Jobs that apply the operators to a folder of Parquet tables.

The folder must contain `<name>.parquet` for each table a job reads: documents (doc_id, text, source),
labels (doc_id, toxic), benchmark (item_id, text), pages (page_id, url) and conversations (conv_id,
turn, role, text).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.llm.chat import ChatCodec, format_chats
from tillwork.llm.decontamination import measure_contamination
from tillwork.llm.fingerprints import (
    fingerprint_to_hex,
    count_neighbours,
    fingerprint_texts,
)
from tillwork.llm.licenses import scan_licenses
from tillwork.llm.line_dedup import dedup_lines, build_line_index
from tillwork.llm.mixing import assign_cyclic_weights, plan_mix
from tillwork.llm.near_dedup import find_near_duplicate_groups
from tillwork.llm.postings import build_index
from tillwork.llm.token_counts import TokenCounter, count_tokens
from tillwork.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tillwork.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tillwork.runtime import materialise

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2.0

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# Labels are split into this many folds, one of which is held out from training for evaluation.
LABEL_FOLDS = 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether the row's doc_id is in the holdout fold."""
    return F.crc32(F.col("doc_id").cast("string")) % LABEL_FOLDS == 0


def train_toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout fold."""
    labels = read_table(spark, source, "labels").where(~is_held_out())
    return fit_toxicity(read_table(spark, source, "documents"), labels)


def source_mix(
    spark: SparkSession,
    source: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute the words each document contributes to a training mix. Sources cycle through `weights` in name order."""
    docs = read_table(spark, source, "documents")
    return plan_mix(
        docs, assign_cyclic_weights(docs, weights), share, max_epochs, seed=seed
    ).drop("key")


def shared_line_report(
    spark: SparkSession, source: str, min_chars: int = 10, min_documents: int = 2
) -> DataFrame:
    """Report the lines dropped per document as duplicates from earlier ones, and the remaining text's SHA-256."""
    docs = read_table(spark, source, "documents")
    deduplicated = dedup_lines(docs, build_line_index(docs, min_chars), min_documents)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    scored = score_toxicity(
        read_table(spark, source, "documents"), train_toxicity_model(spark, source)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_report(
    spark: SparkSession, source: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Report each document's SimHash and the smallest doc_id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, source, "documents"), shingle_words, max_distance
    )
    return groups.select(
        "doc_id", fingerprint_to_hex("fingerprint").alias("fingerprint"), "component_id"
    )


def url_verdicts(
    spark: SparkSession, source: str, rules: Sequence[UrlRule] = URL_RULES
) -> DataFrame:
    """Allow or block each page by (verdict, host, path) `rules`, or, if none match, based on the URLs they label."""
    return classify_urls(
        read_table(spark, source, "pages"), [UrlRule(*rule) for rule in rules]
    )


def contamination_report(
    spark: SparkSession, source: str, window_words: int = 13, slop: int = 0
) -> DataFrame:
    """Report each document's benchmark overlap, with the count and SHA-256 of the matched item ids."""
    index = build_index(read_table(spark, source, "documents"))
    return measure_contamination(
        index, read_table(spark, source, "benchmark"), window_words, slop
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's declared licences, their most restrictive category, and the matching sentences."""
    return scan_licenses(read_table(spark, source, "documents")).select(
        "doc_id",
        F.size("licenses").cast("bigint").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        "category",
        F.array_join("sentences", ",").alias("sentences"),
    )


def chat_sequences(
    spark: SparkSession, source: str, ranks_file: str = "byte_bpe_50k.tiktoken"
) -> DataFrame:
    """Encode conversations as token ids for training, with the loss applied to each response and its stop token."""
    return format_chats(
        read_table(spark, source, "conversations"),
        ChatCodec.load(ranks_file),
        learn_to_stop=True,
    )


def token_count_report(
    spark: SparkSession,
    source: str,
    tokenizer: str = "piece_bpe_32k.model",
    limit: int = 4096,
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds `limit` tokens."""
    docs = read_table(spark, source, "documents")
    token_counts = count_tokens(docs, TokenCounter.prepare(docs, tokenizer))
    return token_counts.withColumn("over_limit", F.col("n_tokens") > limit)


def fingerprint_report(spark: SparkSession, source: str, radius: int = 3) -> DataFrame:
    """Report each document's fingerprint, neighbour count within `radius` bits, and first document in that radius."""
    return count_neighbours(
        materialise(fingerprint_texts(read_table(spark, source, "documents"))), radius
    )
