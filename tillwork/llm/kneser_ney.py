"""Two interpolated Kneser-Ney trigram models, one per class, that back off to shared counts.

Each class discounts its own trigram counts, then its own bigram and unigram continuation counts. The
remaining probability mass is distributed by the pooled continuation counts of both classes. An n-gram
that is rare in one class is therefore scored from corpus-wide statistics, not with an arbitrary penalty.

Each n-gram of symbols is packed into one integer, with its last symbol in the lowest bits.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.operators.skew import lookup_join
from tillwork.runtime import materialise, create_local_df

ORDER = 3
SYMBOL_BITS = 21
# Padding symbol for the start of a text. Word symbols are numbered from 1.
START_SYMBOL = 0

DISCOUNT = 0.75
_CLASSES = ("positive", "negative")


class _SortedLookup(NamedTuple):
    """A lookup table of sorted keys, each with one value per class."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, query_keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.keys, query_keys)
        is_present = indices < np.searchsorted(self.keys, query_keys, side="right")
        result = np.full((len(query_keys), 2), default)
        result[is_present] = self.values[indices[is_present]]
        return result


class InMemoryKneserNeyPair(NamedTuple):
    """Both models as arrays: discounted n-gram probabilities and context backoff weights for each order from 1 up."""

    shared: np.ndarray
    discounted: list[_SortedLookup]
    left_over: list[_SortedLookup]

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each trigram's last symbol under the positive and negative models."""
        probs = self.shared[ngrams & _ngram_mask(1), None]
        for order, (discounted, backoff_weights) in enumerate(
            zip(self.discounted, self.left_over), start=1
        ):
            suffix = ngrams & _ngram_mask(order)
            probs = (
                discounted.get(suffix, 0.0)
                + backoff_weights.get(suffix >> SYMBOL_BITS, 1.0) * probs
            )
        return probs

    def log_ratios(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the positive-to-negative log-likelihood ratio of each trigram's last symbol."""
        positive, negative = self.probabilities(ngrams).T
        return np.log(positive / negative)


class KneserNeyPair(NamedTuple):
    """Both models as one materialised, distributed table, with an in-memory copy if it is small enough.

    `table` has one row per n-gram, with the columns order, gram, `seen` (the total count across both
    classes), and `positive` and `negative` (the discounted probability in each class).
    """

    table: DataFrame
    symbols: int
    in_memory: InMemoryKneserNeyPair | None

    @classmethod
    def fit(
        cls, counts: DataFrame, vocab_size: int, max_ngrams: int
    ) -> "KneserNeyPair":
        """Fit both models from (gram, positive, negative) trigram counts, with symbol ids up to `vocab_size`.

        No n-grams are pruned. The models are also collected to the driver if no order exceeds `max_ngrams` n-grams.
        """
        levels = {ORDER: materialise(counts.toDF("gram", *_CLASSES))}
        for order in range(ORDER - 1, 0, -1):
            by_suffix = levels[order + 1].groupBy(
                F.col("gram").bitwiseAND(_ngram_mask(order)).alias("gram")
            )
            levels[order] = by_suffix.agg(
                *(F.expr(f"count_if({label} > 0) AS {label}") for label in _CLASSES)
            )
        table = materialise(
            reduce(
                DataFrame.union,
                (
                    _compute_discounted_probs(level, order)
                    for order, level in levels.items()
                ),
            )
        )
        fits_in_memory = all(
            size <= max_ngrams for _, size in table.groupBy("order").count().collect()
        )
        return cls(
            table,
            vocab_size,
            _collect_model(table, vocab_size) if fits_in_memory else None,
        )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each trigram's last symbol under the positive and negative models."""
        if self.in_memory:
            return self.in_memory.probabilities(ngrams)
        queries = create_local_df(
            self.table.sparkSession,
            list(enumerate(ngrams.tolist())),
            "place bigint, gram bigint",
        )
        result = self._with_probabilities(queries).toArrow().sort_by("place")
        return np.column_stack([result[label].to_numpy() for label in _CLASSES])

    def with_log_ratios(self, ngrams: DataFrame) -> DataFrame:
        """Add `ratio`, the positive-to-negative log-likelihood ratio of each gram's last symbol. Rows must be distinct."""
        return self._with_probabilities(ngrams).select(
            *ngrams.columns, F.expr("ln(positive / negative) AS ratio")
        )

    def _with_probabilities(self, ngrams: DataFrame) -> DataFrame:
        orders = range(1, ORDER + 1)
        suffixes = F.array(
            *(F.col("gram").bitwiseAND(_ngram_mask(order)) for order in orders)
        )
        context = F.shiftright("ending", SYMBOL_BITS).alias("context")
        queries = ngrams.withColumn("order", F.explode(F.lit(list(orders))))
        queries = queries.withColumn(
            "ending", F.element_at(suffixes, F.col("order"))
        ).select("*", context)
        model = self.table.withColumnRenamed("gram", "ending")
        backoff_weights = model.groupBy("order", context).agg(
            *((1 - F.sum(label)).alias(f"left_{label}") for label in _CLASSES)
        )
        joined = lookup_join(
            lookup_join(queries, model, ["order", "ending"]),
            backoff_weights,
            ["order", "context"],
        )

        smoothed_total = (
            model.where(F.col("order") == 1).agg(F.sum("seen")).first()[0] or 0
        ) + self.symbols
        prob_sql = f"(coalesce(max(seen) FILTER (WHERE `order` = 1), 0) + 1) / {smoothed_total}D"
        for order in orders:
            discounted_sql = f"coalesce(max({{0}}) FILTER (WHERE `order` = {order}), 0)"
            prob_sql = f"({discounted_sql} + coalesce(max(left_{{0}}) FILTER (WHERE `order` = {order}), 1) * {prob_sql})"
        return joined.groupBy(ngrams.columns).agg(
            *(F.expr(prob_sql.format(label)).alias(label) for label in _CLASSES)
        )


def encode_trigrams(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the packed trigram ending at each symbol, where text i is `symbols[offsets[i]:offsets[i + 1]]`."""
    symbols = symbols.astype(np.int64)
    positions = np.arange(len(symbols)) - np.repeat(offsets[:-1], np.diff(offsets))
    lagged = (
        np.where(positions >= lag, np.roll(symbols, lag), START_SYMBOL)
        for lag in range(ORDER)
    )
    return sum(symbol << SYMBOL_BITS * lag for lag, symbol in enumerate(lagged))


def _ngram_mask(order: int) -> int:
    return (1 << SYMBOL_BITS * order) - 1


def _compute_discounted_probs(counts: DataFrame, order: int) -> DataFrame:
    """Compute the rows of `KneserNeyPair.table` for one n-gram order."""
    counts = counts.withColumn("context", F.shiftright("gram", SYMBOL_BITS))
    totals = counts.groupBy("context").agg(
        F.sum("positive").alias("positives"), F.sum("negative").alias("negatives")
    )
    prob_exprs = (
        f"greatest({label} - {DISCOUNT}D, 0) / greatest({label}s, 1) AS {label}"
        for label in _CLASSES
    )
    # Each context has at most one row per vocabulary symbol, which bounds the skew of this join.
    joined = counts.join(totals, "context")
    return joined.selectExpr(
        f"{order} AS `order`", "gram", "positive + negative AS seen", *prob_exprs
    )


def _collect_model(table: DataFrame, vocab_size: int) -> InMemoryKneserNeyPair:
    orders, ngrams, counts, *class_probs = (
        column.to_numpy() for column in table.toArrow().sort_by("gram").columns
    )
    probabilities = np.column_stack(class_probs)
    pooled_counts = np.ones(vocab_size + 1)
    pooled_counts[START_SYMBOL] = 0
    pooled_counts[ngrams[orders == 1]] += counts[orders == 1]
    discounted = [
        _SortedLookup(ngrams[orders == order], probabilities[orders == order])
        for order in range(1, ORDER + 1)
    ]
    return InMemoryKneserNeyPair(
        pooled_counts / pooled_counts.sum(),
        discounted,
        [_compute_backoff_weights(level) for level in discounted],
    )


def _compute_backoff_weights(discounted: _SortedLookup) -> _SortedLookup:
    contexts, context_indices = np.unique(
        discounted.keys >> SYMBOL_BITS, return_inverse=True
    )
    assigned_mass = [
        np.bincount(context_indices, class_probs, len(contexts))
        for class_probs in discounted.values.T
    ]
    return _SortedLookup(contexts, 1 - np.column_stack(assigned_mass))
