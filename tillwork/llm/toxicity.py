"""Toxicity scoring using the log-likelihood ratio between toxic and non-toxic language models.

Both are word-level Kneser-Ney models. Most words carry no toxicity signal, and estimating them per class
only adds noise and a bias towards the dominant language or topic of the toxic examples. A word therefore
gets its own symbol only if it is significantly associated with toxic text. If the evidence is stronger for
its stem, the word shares the stem's symbol and counts. All other words map to one out-of-vocabulary (OOV)
symbol. OOV words with no toxic association have the same probability in both classes and cancel from the
ratio. Those with an association but too few occurrences to be significant are estimated from their own
discounted counts, with backoff to the pooled counts, and weighted by the strength of the evidence.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.calibration import ALWAYS_NEGATIVE, Calibration, calibrate
from tillwork.llm.kneser_ney import (
    DISCOUNT,
    SYMBOL_BITS,
    KneserNeyPair,
    encode_trigrams,
)
from tillwork.llm.near_dedup import hash_shingles
from tillwork.llm.pieces import TokenizedTexts, split_words
from tillwork.llm.rows import text_bytes
from tillwork.llm.workers import prepare_workers
from tillwork.operators.skew import lookup_join
from tillwork.runtime import materialise

# A stem is a word's byte prefix followed by "*", which never occurs in a word.
_STEM_BYTES = (4, 6)
_OOV_SYMBOL = 1
_DEDUP_SHINGLE_WORDS = 5
_SKETCH_HASHES = 7
# Maximum vocabulary size that fits in a packed trigram. Excess terms are scored like rare terms, but undamped.
_MAX_SYMBOLS = 2**SYMBOL_BITS - 1 - _OOV_SYMBOL
_ROWS_PER_BATCH = 100_000
# Joined log ratios are rounded to multiples of this step so that their sums are exact and order-independent.
_RATIO_STEP = 2.0**-30


class _ModelComponent(NamedTuple):
    """A lookup table that adds a log ratio per word, keyed by a feature such as the trigram ending at that word.

    `occurrences`, `name` and `kind` are the feature extractor, column name and type (see `_count_by_class`).
    `with_log_ratios` adds a ratio column to a DataFrame of distinct features. If the component is small
    enough to broadcast, `in_memory.value.log_ratios` returns the ratios for an array of features.
    """

    occurrences: Callable[[TokenizedTexts], tuple]
    name: str
    kind: str
    with_log_ratios: Callable[[DataFrame], DataFrame]
    in_memory: Broadcast | None


class _Terms(NamedTuple):
    """Words and stems with their log ratios, sorted by descending evidence."""

    terms: pa.Array
    ratios: np.ndarray

    @classmethod
    def collect(cls, toxic_terms: DataFrame) -> "_Terms":
        table = toxic_terms.select("term", "evidence", "ratio").toArrow()
        table = table.sort_by([("evidence", "descending"), ("term", "ascending")])
        return cls(
            table["term"].combine_chunks().cast(pa.binary()), table["ratio"].to_numpy()
        )

    def log_ratios(self, words: pa.Array) -> np.ndarray:
        """Return the log ratio of each word's highest-evidence term, or 0 if no term matches."""
        return np.append(self.ratios, 0.0)[_find_term_indices(words, self.terms)]


class ToxicityModel(NamedTuple):
    """The log-likelihood ratio components, their broadcast row limit, and the ratio-to-score calibration."""

    parts: list[_ModelComponent]
    broadcast_rows: int
    calibration: Calibration = ALWAYS_NEGATIVE

    def scored(self, docs: DataFrame) -> DataFrame:
        """Return (row, score): all columns of `docs` and the toxicity probability, 0 for null or wordless text."""
        return _compute_log_ratios(docs, self).select(
            "row", self.calibration.probability(F.col("ratio")).alias("score")
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 500_000,
    max_grams: int = 200_000,
    min_lift: float = 2.0,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in `labels`, a table of (doc_id, toxic).

    At most `max_examples` labels are used, sampled by a hash of the id. N-grams are never pruned.
    `max_grams` limits the entries broadcast per table; larger tables are joined instead and give the same
    scores. A word is associated with toxicity if it is more than `min_lift` times as frequent in toxic text.

    Null ids and labels are ignored, and conflicting labels resolve to toxic. If either class has no
    examples, every score is 0.
    """
    if min_lift <= 0 or max_grams <= 0:
        raise ValueError("min_lift and max_grams must be positive")
    sc = docs.sparkSession.sparkContext
    prepare_workers(docs.sparkSession)
    examples = _select_training_examples(docs, labels, max_examples)
    toxic_terms = _find_toxic_terms(examples, min_lift)
    vocabulary = sc.broadcast(_Terms.collect(toxic_terms.where("has_symbol")).terms)

    def extract_trigram_features(
        tokenized: TokenizedTexts,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            *np.unique(
                _extract_trigrams(tokenized, vocabulary.value), return_inverse=True
            ),
            tokenized.rows,
        )

    counts = _count_by_class(examples, extract_trigram_features, "gram", "bigint")
    lm_pair = KneserNeyPair.fit(counts, _OOV_SYMBOL + len(vocabulary.value), max_grams)
    in_memory = sc.broadcast(lm_pair.in_memory) if lm_pair.in_memory else None
    trigram_component = _ModelComponent(
        extract_trigram_features, "gram", "bigint", lm_pair.with_log_ratios, in_memory
    )
    model = ToxicityModel(
        [trigram_component, _build_rare_word_component(toxic_terms, max_grams)],
        max_grams,
    )

    def score_leave_one_out(class_filter: str, ratio_col: str) -> DataFrame:
        """Compute calibration ratios without each example's own count, which biases its rare words to its class."""
        rare_component = _build_rare_word_component(
            toxic_terms.withColumn("ratio", F.col(ratio_col)), max_grams
        )
        return _compute_log_ratios(
            examples.where(class_filter),
            model._replace(parts=[trigram_component, rare_component]),
        )

    scored = score_leave_one_out("toxic", "less_toxic").union(
        score_leave_one_out("NOT toxic", "less_ordinary")
    )
    return model._replace(
        calibration=calibrate(
            scored.select("ratio", F.col("row.toxic").alias("positive"))
        )
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return doc_id, the score of the full text, and predicted (1 if score >= `threshold`, else 0) for each row."""
    scored = model.scored(docs.select("doc_id", "text")).select("row.doc_id", "score")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows scoring below `threshold`, including null and empty texts. A broadcast model needs no shuffle."""
    return model.scored(docs).where(F.col("score") < threshold).select("row.*")


def _lowercase_text_bytes() -> Column:
    return F.lower(text_bytes().cast("string")).cast("binary")


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return (text, toxic) examples without near-duplicates, which would bias all their words towards their class.

    A text is a near-duplicate if earlier texts of its class contain at least half of its smallest shingle hashes.
    """

    @F.arrow_udf("array<bigint>")
    def compute_sketch(texts: pa.Array) -> pa.Array:
        shingle_hashes = (
            hash_shingles(text, _DEDUP_SHINGLE_WORDS).view(np.int64)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.sort(hashes)[:_SKETCH_HASHES].tolist() for hashes in shingle_hashes],
            pa.list_(pa.int64()),
        )

    valid_labels = labels.selectExpr("doc_id", "boolean(toxic) AS toxic").dropna()
    unique_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = unique_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    joined = docs.select("doc_id", _lowercase_text_bytes().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    labelled = materialise(joined.withColumn("sketch", compute_sketch("text")))
    retained_ids = (
        labelled.selectExpr(
            "toxic",
            "struct(doc_id, size(sketch) AS hashes) AS holder",
            "explode(sketch) AS hash",
        )
        .groupBy("toxic", "hash", "holder")
        .count()
        .groupBy("toxic", "hash")
        .agg(F.expr("min(struct(holder, count)) AS first"))
        .groupBy("first.holder")
        .agg(F.sum("first.count").alias("own"))
        .where("2 * own > holder.hashes")
        .select("holder.doc_id")
        .distinct()
    )
    return labelled.join(
        F.broadcast(materialise(retained_ids)), "doc_id", "left_semi"
    ).select("text", "toxic")


def _count_by_class(
    examples: DataFrame,
    extract_features: Callable[[TokenizedTexts], tuple],
    feature_col: str,
    feature_type: str,
) -> DataFrame:
    """Count features per class as (`feature_col`, toxic, ordinary), pre-aggregating each batch before the shuffle.

    `extract_features` takes a tokenized batch and returns its distinct features, followed by the feature
    index and the row index of each occurrence.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, feature_ids, rows = extract_features(split_words(batch["text"]))
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
            class_counts = (
                np.bincount(feature_ids[mask], minlength=len(features))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                [features, *class_counts], [feature_col, "toxic", "ordinary"]
            )

    batch_counts = examples.mapInArrow(
        count_features, f"{feature_col} {feature_type}, toxic bigint, ordinary bigint"
    )
    return batch_counts.groupBy(feature_col).agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")
    )


def _find_toxic_terms(examples: DataFrame, min_lift: float) -> DataFrame:
    """Return (term, evidence, has_symbol, ratio, less_toxic, less_ordinary) for toxicity-associated words and stems.

    Terms that pass a likelihood-ratio test at the Bayesian information criterion (BIC) threshold get a symbol
    and a ratio of 0. The rest get the log ratio of their smoothed counts, damped by the odds that the association
    is real, which reach 1 at that threshold. less_toxic and less_ordinary are leave-one-out ratios, computed
    with one fewer example of that class.
    """

    def extract_unique_words(
        tokenized: TokenizedTexts,
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        pairs = np.sort(tokenized.rows << 32 | tokenized.codes)
        distinct = pairs[np.diff(pairs, prepend=-1) > 0]
        return tokenized.terms, distinct & 0xFFFFFFFF, distinct >> 32

    counts = materialise(
        _count_by_class(examples, extract_unique_words, "word", "binary")
    )
    totals = counts.selectExpr(
        "sum(toxic)", "sum(ordinary)", "count_if(toxic > 0)", "count_if(ordinary > 0)"
    ).first()
    toxic_total, ordinary_total, toxic_vocab_size, ordinary_vocab_size = (
        total or 1 for total in totals
    )
    terms = (
        counts.withColumn("term", F.explode(_word_and_stems(F.col("word"))))
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    )
    min_share = min_lift * toxic_total / (min_lift * toxic_total + ordinary_total)
    bic_threshold = np.log(toxic_total + ordinary_total) / 2
    toxic_count = F.col("toxic")
    ordinary_count = F.col("ordinary")

    def compute_evidence(n_toxic: Column, n_ordinary: Column) -> Column:
        """Return the log-likelihood ratio statistic for a term's counts, or null if it has no toxic association."""
        observed = F.try_divide(n_toxic, n_toxic + n_ordinary)
        ordinary_llr = F.coalesce(
            n_ordinary * F.ln((1 - observed) / (1 - min_share)), F.lit(0.0)
        )
        return F.when(
            observed > min_share, n_toxic * F.ln(observed / min_share) + ordinary_llr
        )

    def compute_ratio(n_toxic: Column, n_ordinary: Column) -> Column:
        p_pooled = (n_toxic + n_ordinary) / (toxic_total + ordinary_total)
        p_toxic, p_ordinary = (
            (
                F.greatest(count - DISCOUNT, F.lit(0.0))
                + DISCOUNT * vocab_size * p_pooled
            )
            / total
            for count, vocab_size, total in (
                (n_toxic, toxic_vocab_size, toxic_total),
                (n_ordinary, ordinary_vocab_size, ordinary_total),
            )
        )
        odds = F.least(
            F.exp(compute_evidence(n_toxic, n_ordinary) - bic_threshold), F.lit(1.0)
        )
        is_rare = compute_evidence(n_toxic, n_ordinary).isNotNull() & ~F.col(
            "has_symbol"
        )
        return F.when(is_rare, odds * F.ln(p_toxic / p_ordinary)).otherwise(0.0)

    scored_terms = terms.withColumn(
        "evidence", compute_evidence(toxic_count, ordinary_count)
    )
    toxic_terms = scored_terms.where(F.isnotnull("evidence") & F.lit(all(totals)))
    toxic_terms = materialise(
        toxic_terms.withColumn("has_symbol", F.col("evidence") > bic_threshold)
    )
    if toxic_terms.where("has_symbol").count() > _MAX_SYMBOLS:
        top_terms = (
            toxic_terms.orderBy(F.desc("evidence"), "term")
            .limit(_MAX_SYMBOLS)
            .select("term", "has_symbol")
        )
        toxic_terms = materialise(
            toxic_terms.drop("has_symbol").join(top_terms, "term", "left").fillna(False)
        )
    ratios = {
        "ratio": compute_ratio(toxic_count, ordinary_count),
        "less_toxic": compute_ratio(toxic_count - 1, ordinary_count),
        "less_ordinary": compute_ratio(
            toxic_count, F.greatest(ordinary_count - 1, F.lit(0))
        ),
    }
    return toxic_terms.withColumns(ratios).drop("toxic", "ordinary")


def _build_rare_word_component(
    toxic_terms: DataFrame, broadcast_rows: int
) -> _ModelComponent:
    """Build the component that scores each OOV word by the log ratio of its highest-evidence term."""

    def extract_word_features(
        tokenized: TokenizedTexts,
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        return tokenized.terms, tokenized.codes, tokenized.rows

    def with_log_ratios(words: DataFrame) -> DataFrame:
        terms = lookup_join(
            words.withColumn("term", F.explode(_word_and_stems(F.col("word")))),
            toxic_terms,
            "term",
        )
        best_ratio_sql = (
            "min_by(ratio, struct(-evidence, term)) FILTER (WHERE evidence IS NOT NULL)"
        )
        return terms.groupBy(words.columns).agg(
            F.expr(f"coalesce({best_ratio_sql}, 0) AS ratio")
        )

    can_broadcast = toxic_terms.count() <= broadcast_rows
    in_memory = (
        toxic_terms.sparkSession.sparkContext.broadcast(_Terms.collect(toxic_terms))
        if can_broadcast
        else None
    )
    return _ModelComponent(
        extract_word_features, "word", "binary", with_log_ratios, in_memory
    )


def _word_and_stems(word: Column) -> Column:
    stems = (
        F.concat(F.substring(word, 1, length), F.lit(b"*")) for length in _STEM_BYTES
    )
    return F.array_distinct(F.array(word, *stems))


def _find_term_indices(words: pa.Array, terms: pa.Array) -> np.ndarray:
    """Return the lowest index in `terms` of each word or any of its stems, or -1 if none match."""
    stems = (
        pc.binary_replace_slice(words, length, 2**31, b"*") for length in _STEM_BYTES
    )
    return (
        pc.min_element_wise(*(pc.index_in(form, terms) for form in (words, *stems)))
        .fill_null(-1)
        .to_numpy()
    )


def _extract_trigrams(tokenized: TokenizedTexts, vocabulary: pa.Array) -> np.ndarray:
    symbols = _find_term_indices(tokenized.terms, vocabulary) + 1 + _OOV_SYMBOL
    return encode_trigrams(symbols[tokenized.codes], tokenized.bounds)


def _compute_log_ratios(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (row, ratio): all columns of `docs` and the toxic minus non-toxic log-likelihood per word, or null."""
    broadcast_components = [
        (component.occurrences, component.in_memory)
        for component in model.parts
        if component.in_memory
    ]

    @F.arrow_udf("double")
    def log_ratio(texts: pa.Array) -> pa.Array:
        tokenized = split_words(texts)
        sums = np.zeros(len(texts))
        for extract_features, table in broadcast_components:
            features, feature_ids, _ = extract_features(tokenized)
            sums += tokenized.totals(table.value.log_ratios(features)[feature_ids])
        return pa.array(
            sums / np.maximum(tokenized.sizes, 1), mask=tokenized.sizes == 0
        )

    rows = docs.select(
        F.struct("*").alias("row"), _lowercase_text_bytes().alias("text")
    )
    rows = rows.withColumn("digest", F.unhex(F.md5("text")))
    scored = rows.select(
        "row",
        "digest",
        (log_ratio("text") if broadcast_components else F.lit(0.0)).alias("ratio"),
    )
    for component in model.parts:
        if not component.in_memory:
            means = _mean_ratios_via_join(
                rows.select("digest", "text"), component, model.broadcast_rows
            )
            scored = lookup_join(scored, means, "digest").select(
                "row", "digest", F.expr("ratio + mean AS ratio")
            )
    return scored.drop("digest")


def _mean_ratios_via_join(
    texts: DataFrame, component: _ModelComponent, broadcast_rows: int
) -> DataFrame:
    """Return (digest, mean): the component's mean log ratio per word, for each distinct text that has words.

    Each distinct feature is scored once. The most frequent features are broadcast-joined and summed
    map-side, so only the remaining ones are shuffled.
    """
    extract_features = component.occurrences
    feature_col = component.name

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, feature_ids, rows = extract_features(split_words(batch["text"]))
            pairs, counts = np.unique(rows << 32 | feature_ids, return_counts=True)
            for start in range(0, len(pairs), _ROWS_PER_BATCH):
                chunk = slice(start, start + _ROWS_PER_BATCH)
                columns = [
                    batch["digest"].take(pairs[chunk] >> 32),
                    features.take(pairs[chunk] & 0xFFFFFFFF),
                    counts[chunk],
                ]
                yield pa.record_batch(columns, ["digest", feature_col, "times"])

    feature_counts = texts.mapInArrow(
        count_features, f"digest binary, {feature_col} {component.kind}, times bigint"
    )
    rounded = F.rint(F.col("ratio") / _RATIO_STEP) * _RATIO_STEP
    scored = materialise(
        component.with_log_ratios(
            feature_counts.groupBy(feature_col).count()
        ).withColumn("ratio", rounded)
    )
    hot_features = F.broadcast(
        scored.orderBy(F.desc("count"), feature_col).limit(broadcast_rows)
    )
    partial_sums = materialise(
        feature_counts.join(hot_features, feature_col, "left")
        .groupBy(
            "digest", F.when(F.isnull("ratio"), F.col(feature_col)).alias(feature_col)
        )
        .agg(F.sum("times").alias("times"), F.expr("sum(times * ratio) AS total"))
    )
    cold_sums = lookup_join(
        partial_sums.where("total IS NULL"), scored, feature_col
    ).selectExpr("digest", "times", "times * ratio AS total")
    totals = (
        partial_sums.where("total IS NOT NULL").drop(feature_col).unionByName(cold_sums)
    )
    return materialise(
        totals.groupBy("digest").agg(F.expr("sum(total) / sum(times) AS mean"))
    )
