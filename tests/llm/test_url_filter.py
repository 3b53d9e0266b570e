"""Tests for rule-based URL filtering with a character n-gram model fallback. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    assert_native_plan,
    assert_columns_preserved,
    to_signed_int64,
    add_conflicting_columns,
)
from tests.support import rows
from tillwork.llm import url_filter
from tillwork.llm.calibration import ALWAYS_NEGATIVE, Calibration, calibrate
from tillwork.llm.queries import URL_RULES
from tillwork.llm.url_filter import UrlRule, drop_blocked, fit_url_model, classify_urls
from tillwork.runtime import materialise, create_local_df


def pages(spark, urls):
    return add_conflicting_columns(
        create_local_df(spark, list(enumerate(urls)), "page_id bigint, url string")
    )


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    words_by_label = {
        True: ["win", "casino", "777", "free", "bonus"],
        False: ["library", "science", "news", "docs", "city"],
    }
    labels = (rng.random() < 0.3 for _ in range(count))
    return [
        (
            f"https://{'-'.join(rng.sample(words_by_label[label], 2))}.test/{rng.randrange(9999)}",
            label,
        )
        for label in labels
    ]


@pytest.fixture(scope="module")
def examples():
    return generate_labelled_urls(1, 400)


@pytest.fixture(scope="module")
def model(spark, examples):
    edge_cases = [(None, True), ("https://unlabelled.test/", None), *examples[:50]]
    return fit_url_model(
        create_local_df(spark, examples + edge_cases, "url string, rejected boolean"),
        max_context=2,
    )


def test_longest_matching_rule_takes_precedence(spark, model):
    cases = {
        "https://A.Example.NET/en/x?q=/fr/#top": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "ftp://net/": ("net", "/", "net/", "block"),
        "x://www.example.com/de/://y": (
            "www.example.com",
            "/de/://y",
            "example.com/de/",
            "block",
        ),
        "://É.org/fr/\n1": ("É.org", "/fr/\n1", "org/fr/", "allow"),
        "http://example.net?/en/": ("example.net", "", None),
        "http://example.net:80/en/": ("example.net:80", "/en/", None),
        "http://example.com/de": ("example.com", "/de", None),
        "example.net/en/": ("", "", None),
        None: ("", "", None),
    }
    classified = rows(classify_urls(pages(spark, cases), URL_RULES, model))
    assert [
        row[1 : 1 + len(expected)] for row, expected in zip(classified, cases.values())
    ] == list(cases.values())
    assert all(
        row[4] in ("allow", "block") and (row[3] is None) != (row[5] is None)
        for row in classified
    )


def test_log_ratios_match_witten_bell_with_rare_ngrams_pruned(spark, examples, model):
    def extract_trigrams(url):
        padded = f"\x02\x02{url}\x03"
        return [padded[i : i + 3] for i in range(len(url) + 1)]

    counts = {True: Counter(), False: Counter()}
    for url, label in set(examples):
        if to_signed_int64(xxh64_intdigest(url.encode(), 42)) % 5:
            counts[label].update(
                ngram[start:] for ngram in extract_trigrams(url) for start in range(3)
            )

    def compute_probability(label, ngram):
        if not ngram:
            return 1 / 256
        observed = {
            other: n for other, n in counts[label].items() if other[:-1] == ngram[:-1]
        }
        frequent = {
            other: n
            for other, n in observed.items()
            if counts[True][other] + counts[False][other] >= 2
        }
        denominator = max(sum(observed.values()) + len(observed), 1)
        return frequent.get(ngram, 0) / denominator + (
            1 - sum(frequent.values()) / denominator
        ) * compute_probability(label, ngram[1:])

    urls = ["https://free-docs.test/77", "", "\N{GRINNING FACE}é://\n"]
    log_ratios = [
        sum(
            math.log(compute_probability(True, g) / compute_probability(False, g))
            for g in extract_trigrams(url)
        )
        / (len(url) + 1)
        for url in urls
    ]
    classified = rows(
        classify_urls(
            pages(spark, urls), [], model._replace(calibration=Calibration(0.0, 1.0))
        )
    )
    assert [row[5] for row in classified] == pytest.approx(
        [1 / (1 + math.exp(-ratio)) for ratio in log_ratios]
    )


def test_model_and_scores_are_independent_of_broadcast_limit(
    spark, examples, model, strained
):
    train_df = create_local_df(spark, examples, "url string, rejected boolean")
    low_limit_model = fit_url_model(train_df, max_context=2, broadcast_rows=5)
    assert rows(low_limit_model.table.select("known")) == rows(
        model.table.select("known")
    )
    assert low_limit_model.calibration == pytest.approx(model.calibration)
    test_df = pages(spark, [None, *(url for url, _ in generate_labelled_urls(3, 50))])
    probabilities = [
        [row[5] for row in rows(classify_urls(test_df, [], fitted))]
        for fitted in (low_limit_model, model)
    ]
    assert probabilities[0] == pytest.approx(probabilities[1])


def test_filters_unseen_and_very_long_urls(spark, model, strained):
    test_examples = generate_labelled_urls(2, 100) + [
        ("https://casino.test/" + "777-bonus" * 20_000, True)
    ]
    test_examples += [("https://city-news.test/1", False)] * 100
    pages_df = pages(spark, [url for url, _ in test_examples])
    allowed_df = drop_blocked(pages_df, [], model)
    assert [row[0] for row in rows(allowed_df.select("page_id"))] == [
        i for i, (_, rejected) in enumerate(test_examples) if not rejected
    ]
    assert_columns_preserved(allowed_df, pages_df)


def test_single_verdict_rules_allow_unmatched_urls_without_python_udfs(
    spark, monkeypatch
):
    monkeypatch.setattr(
        url_filter, "materialise", lambda df: assert_native_plan(df) or materialise(df)
    )
    urls = [f"http://{i}.{'bad' if i else 'other'}.test/" for i in range(30)]
    classified_df = classify_urls(pages(spark, urls), [UrlRule("block", "bad.test")])
    assert [row[4] for row in rows(classified_df)] == ["allow"] + ["block"] * 29
    assert_native_plan(classified_df)


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="maybe"):
        classify_urls(pages(spark, []), [UrlRule("maybe", "test")])


def test_calibration_recovers_known_parameters(spark):
    ratios_df = spark.range(0, 200_000, numPartitions=4).select(
        (F.col("id") / 100_000 - 0.7).alias("ratio")
    )
    fitted = calibrate(
        ratios_df.withColumn(
            "positive", F.rand(1) < Calibration(0.3, 8.0).probability(F.col("ratio"))
        )
    )
    assert fitted == pytest.approx((0.3, 8.0), rel=0.1)
    assert calibrate(ratios_df.withColumn("positive", F.lit(True))) == ALWAYS_NEGATIVE
