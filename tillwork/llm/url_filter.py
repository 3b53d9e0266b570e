"""Classify URLs as allowed or blocked using rules, falling back to a character n-gram model.

Two character-level Markov models are fitted, one on accepted URLs and one on rejected URLs. Each predicts
a character from its longest known context, interpolated with all shorter contexts (Witten-Bell smoothing).
The per-character log-likelihood ratio is calibrated on held-out examples. The models are stored in a
materialised table that grows with the training data and does not need to fit on one machine.

Only built-in DataFrame functions are used; no Python runs on the executors.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.text import ascii_lower
from tillwork.llm.calibration import ALWAYS_NEGATIVE, Calibration, calibrate
from tillwork.operators.skew import lookup_join
from tillwork.runtime import materialise

ALLOW, BLOCK = "allow", "block"

# Start and end markers used to pad a URL.
_BEGIN, _END = "\x02", "\x03"
# Uniform base probability that both models fall back to for unseen characters.
_UNKNOWN_CHAR_PROB = 1 / 256
# One of this many folds is held out of training and used for calibration.
_CALIBRATION_FOLDS = 5
# Log ratios are rounded to multiples of this so that their sum is exact and independent of row order.
_RATIO_STEP = 2.0**-30


class UrlRule(NamedTuple):
    """A rule matching URLs on `host` (lowercase) or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


class UrlModel(NamedTuple):
    """Both Markov models in one materialised table, with the calibration from log ratio to rejection probability.

    `table` has one row per known n-gram. `own_accepted` and `own_rejected` are the probability of its
    last character given the preceding ones, before interpolation; `escape_accepted` and `escape_rejected`
    are its backoff weights when used as a context. `broadcast_rows` limits the number of rows broadcast
    during scoring and never affects the scores.
    """

    table: DataFrame
    max_context: int
    broadcast_rows: int
    calibration: Calibration = ALWAYS_NEGATIVE


def extract_host(url: Column) -> Column:
    """Extract the text from the first `://` to `/`, `?` or `#`, ASCII-lowercased; empty if null or without `://`."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to `?` or `#`; empty if the URL is null or has no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return a (rule, verdict) struct for the longest matching rule, or null. Ties go to the earliest rule."""
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def fit_url_model(
    examples: DataFrame,
    max_context: int = 4,
    min_count: int = 2,
    broadcast_rows: int = 20_000,
) -> UrlModel:
    """Fit a model on all (url, rejected) rows, after deduplicating them and dropping rows with nulls.

    The model is variable-order, with contexts of up to `max_context` characters. Every n-gram that occurs
    at least `min_count` times is kept; the rest are pruned and add to their context's escape probability.
    """
    deduplicated = materialise(examples.select("url", "rejected").dropna().distinct())
    is_held_out = F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0
    max_order_counts = (
        deduplicated.where(~is_held_out)
        .select(
            "rejected",
            F.explode(_extract_char_ngrams(F.col("url"), max_context)).alias("gram"),
        )
        .groupBy("gram")
        .agg(
            F.expr("count_if(NOT rejected) AS accepted"),
            F.expr("count_if(rejected) AS rejected"),
        )
    )
    suffixes = F.array(
        *(F.substring("gram", -length, length) for length in range(1, max_context + 2))
    )
    ngram_counts = materialise(
        max_order_counts.withColumn("gram", F.explode(suffixes))
        .groupBy("gram")
        .agg(*_per_class_exprs("sum({0}) AS {0}"))
        .withColumn("context", F.expr("left(gram, length(gram) - 1)"))
    )
    # Witten-Bell smoothing counts one escape event for each distinct character that follows a context.
    event_counts = ngram_counts.groupBy("context").agg(
        *_per_class_exprs("greatest(sum({0}) + count_if({0} > 0), 1) AS events_{0}")
    )
    # Rows per context are bounded by the alphabet size, so this join has no hot key.
    frequent_ngrams = ngram_counts.where(
        F.expr("accepted + rejected") >= min_count
    ).join(event_counts, "context")
    ngram_probs = frequent_ngrams.select(
        F.col("gram").alias("known"), *_per_class_exprs("{0} / events_{0} AS own_{0}")
    )
    by_context = frequent_ngrams.groupBy(F.col("context").alias("known"))
    escape_probs = by_context.agg(
        *_per_class_exprs("1 - sum({0}) / max(events_{0}) AS escape_{0}")
    )
    model = UrlModel(
        materialise(ngram_probs.join(escape_probs, "known", "full")),
        max_context,
        broadcast_rows,
    )

    held_out = deduplicated.where(is_held_out).select(
        "url", F.col("rejected").alias("positive")
    )
    return model._replace(calibration=calibrate(_compute_log_ratios(held_out, model)))


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel | None = None
) -> DataFrame:
    """Classify each (page_id, url) row, returning page_id, host, path, rule, verdict and reject_chance.

    The longest matching rule sets the verdict, in which case reject_chance is null. If no rule matches,
    rule is null and the URL is blocked when the model's reject_chance is at least 0.5. By default, the
    model is fitted on `pages`, using the rule verdicts as labels. A null URL is treated as an empty
    string. A model that was not trained on both classes allows everything.
    """
    classified = _add_verdicts(pages.select("page_id", "url"), rules, model)
    return classified.select(
        "row.page_id", "host", "path", "rule", "verdict", "reject_chance"
    )


def drop_blocked(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel | None = None
) -> DataFrame:
    """Return the rows of `pages` that `classify_urls` allows, preserving all columns."""
    return (
        _add_verdicts(pages, rules, model)
        .where(F.col("verdict") == ALLOW)
        .select("row.*")
    )


def _add_verdicts(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel | None
) -> DataFrame:
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"a verdict must be {ALLOW} or {BLOCK}, not {', '.join(sorted(invalid_verdicts))}"
        )
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    pages_with_rules = (
        pages.select(F.struct("*").alias("row"), url.alias("url"))
        .withColumns({"host": extract_host(url), "path": extract_path(url)})
        .withColumn("fit", match_longest_rule(F.col("host"), F.col("path"), rules))
    )
    model = model or fit_url_model(
        pages_with_rules.select(
            "url", (F.col("fit.verdict") == BLOCK).alias("rejected")
        )
    )
    unmatched_urls = materialise(
        pages_with_rules.where("fit IS NULL").select("url").distinct()
    )
    reject_prob = model.calibration.probability(F.col("ratio")).alias("reject_chance")
    predictions = materialise(
        _compute_log_ratios(unmatched_urls, model).select("digest", reject_prob)
    )
    model_verdict = F.when(F.col("reject_chance") >= 0.5, BLOCK).otherwise(ALLOW)
    joined = lookup_join(
        pages_with_rules.withColumn("digest", _hash_url(F.col("url"))).drop("url"),
        predictions,
        "digest",
    )
    return joined.withColumns(
        {"rule": F.col("fit.rule"), "verdict": F.coalesce("fit.verdict", model_verdict)}
    )


def _per_class_exprs(template: str) -> list[Column]:
    return [F.expr(template.format(label)) for label in ("accepted", "rejected")]


def _hash_url(url: Column) -> Column:
    return F.unhex(F.md5(url))


def _extract_char_ngrams(url: Column, max_context: int) -> Column:
    """Extract the (`max_context` + 1)-gram ending at each character and at the end marker, in linear time."""
    padded = F.concat(F.lit(_BEGIN * max_context), url, F.lit(_END))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{max_context + 1}}}))."), 1)


def _compute_log_ratios(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Return each URL's digest, its other columns, and ratio, the mean of its `_add_ngram_ratios` scores.

    `urls` must be materialised and deduplicated. Each distinct n-gram is scored once. Scores for the most
    frequent n-grams are broadcast, so they are joined and summed map-side.
    """
    passthrough_columns = [name for name in urls.columns if name != "url"]
    url = F.col("url")
    ngrams = urls.select(
        _hash_url(url).alias("digest"),
        *passthrough_columns,
        F.explode(_extract_char_ngrams(url, model.max_context)).alias("gram"),
    )
    ngram_scores = materialise(_add_ngram_ratios(ngrams.groupBy("gram").count(), model))
    joined = _skew_aware_left_join(
        ngrams, ngram_scores, "gram", F.desc("count"), model.broadcast_rows
    )
    return joined.groupBy("digest", *passthrough_columns).agg(
        F.avg("ratio").alias("ratio")
    )


def _add_ngram_ratios(ngrams: DataFrame, model: UrlModel) -> DataFrame:
    """Add ratio to distinct n-grams: the log-likelihood ratio (rejected / accepted) of the last character.

    Probabilities are interpolated from the empty context to the longest. Each step multiplies the
    lower-order estimate by the context's escape probability and adds the character's probability in that context.
    """
    lookup_keys = []
    prob_template = f"{_UNKNOWN_CHAR_PROB}D"
    for length in range(model.max_context + 1):
        start = model.max_context - length + 1
        escape_prob = (
            f"coalesce(max(escape_{{0}}) FILTER (WHERE place = {len(lookup_keys)}), 1)"
        )
        ngram_prob = (
            f"coalesce(max(own_{{0}}) FILTER (WHERE place = {len(lookup_keys) + 1}), 0)"
        )
        lookup_keys += [
            F.substring("gram", start, length),
            F.substring("gram", start, length + 1),
        ]
        prob_template = f"({ngram_prob} + {escape_prob} * {prob_template})"
    accepted_prob, rejected_prob = _per_class_exprs(prob_template)
    lookups = ngrams.select(
        "*", F.posexplode(F.array(*lookup_keys)).alias("place", "known")
    )
    joined = _skew_aware_left_join(
        lookups, model.table, "known", F.length("known"), model.broadcast_rows
    )
    log_ratio = F.rint(F.log(rejected_prob / accepted_prob) / _RATIO_STEP) * _RATIO_STEP
    return joined.groupBy(ngrams.columns).agg(log_ratio.alias("ratio"))


def _skew_aware_left_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    hot_key_order: Column,
    broadcast_rows: int,
) -> DataFrame:
    """Left join `df` to `table`, broadcasting the hot keys so that only rows with other keys are shuffled."""
    hot_rows = F.broadcast(table.orderBy(hot_key_order, key).limit(broadcast_rows))
    return df.join(hot_rows, key).unionByName(
        df.join(hot_rows, key, "left_anti").join(table, key, "left")
    )
