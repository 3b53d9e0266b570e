"""Tests that the Kneser-Ney models match the reference formulas and detect unseen toxic text."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_DOCS, assert_columns_preserved, documents, prose
from tests.support import rows
from tillwork.llm.kneser_ney import (
    START_SYMBOL,
    SYMBOL_BITS,
    KneserNeyPair,
    encode_trigrams,
)
from tillwork.llm.queries import read_table, toxicity_scores
from tillwork.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tillwork.runtime import create_local_df

VOCAB_SIZE = 6
LABELS_SCHEMA = "doc_id bigint, toxic int"

# Nonsense words used as placeholders for insults.
INSULTS = ["grumblewort", "grumbleface", "snarf", "blergh"]


def pack_ngram(ngram):
    return sum(
        symbol << SYMBOL_BITS * offset for offset, symbol in enumerate(reversed(ngram))
    )


def insulting(seed, length):
    return f"{prose(seed, length)} {' '.join(random.Random(seed).choices(INSULTS, k=length // 20))}"


@pytest.fixture(scope="module")
def class_counts():
    rng = random.Random(6)
    texts_by_class = [
        [
            [START_SYMBOL, START_SYMBOL, *rng.choices(range(1, upper), k=9)]
            for _ in range(n)
        ]
        for upper, n in ((4, 5), (6, 30))
    ]
    return [
        Counter(ngram for text in texts for ngram in zip(text, text[1:], text[2:]))
        for texts in texts_by_class
    ]


def fit_kneser_ney(spark, class_counts, max_grams):
    records = [
        (pack_ngram(ngram), *(counts[ngram] for counts in class_counts))
        for ngram in set().union(*class_counts)
    ]
    return KneserNeyPair.fit(
        create_local_df(spark, records, "gram bigint, a bigint, b bigint"),
        VOCAB_SIZE,
        max_grams,
    )


@pytest.fixture(scope="module")
def model(spark):
    records = [(i, (prose if i % 6 else insulting)(i, 60 + i % 90)) for i in range(360)]
    # Hundreds of near-duplicates of one toxic text must not make its harmless words toxic.
    records += [
        (6 * i, f"{insulting(0, 400)} harmless teacups {i}") for i in range(100, 400)
    ]
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id, _ in records] + [
        (None, 1),
        (9001, 1),
        (9002, None),
        (9003, 0),
        (0, 0),
    ]
    return fit_toxicity(
        documents(spark, records + EDGE_CASE_DOCS),
        create_local_df(spark, labels, LABELS_SCHEMA),
    )


def test_trigrams_do_not_cross_document_boundaries():
    ngrams = encode_trigrams(np.array([1, 2, 3, 4, 5]), np.array([0, 3, 3, 5]))
    assert ngrams.tolist() == [
        pack_ngram(ngram)
        for ngram in [(0, 0, 1), (0, 1, 2), (1, 2, 3), (0, 0, 4), (0, 4, 5)]
    ]


def test_probabilities_match_recursive_formula(spark, class_counts):
    def get_counts(label, order):
        return (
            class_counts[label]
            if order == 3
            else Counter(ngram[1:] for ngram in get_counts(label, order + 1))
        )

    def compute_probability(label, ngram, symbol):
        if not ngram:
            pooled = get_counts(0, 1) + get_counts(1, 1)
            return (pooled[symbol,] + 1) / (pooled.total() + VOCAB_SIZE)
        observed = {
            other: count
            for other, count in get_counts(label, len(ngram)).items()
            if other[:-1] == ngram[:-1]
        }
        backoff = compute_probability(label, ngram[1:], symbol)
        return (
            (max(observed.get(ngram, 0) - 0.75, 0) + 0.75 * len(observed) * backoff)
            / sum(observed.values())
            if observed
            else backoff
        )

    ngrams = [
        (a, b, c)
        for a in (0, 1, 5)
        for b in (1, 3, 6)
        for c in range(1, VOCAB_SIZE + 1)
    ]
    actual = fit_kneser_ney(spark, class_counts, 1000).probabilities(
        np.array([pack_ngram(ngram) for ngram in ngrams])
    )
    assert np.allclose(
        actual,
        [
            [compute_probability(label, ngram, ngram[-1]) for label in (0, 1)]
            for ngram in ngrams
        ],
    )


def test_pruned_model_probabilities_sum_to_one(spark, class_counts):
    model_pair = fit_kneser_ney(spark, class_counts, 4)
    for context in [(0, 0), (0, 1), (1, 2), (6, 6)]:
        ngrams = np.array(
            [pack_ngram((*context, symbol)) for symbol in range(1, VOCAB_SIZE + 1)]
        )
        assert np.allclose(model_pair.probabilities(ngrams).sum(axis=0), 1)


def test_ngrams_over_broadcast_limit_keep_exact_counts(spark, class_counts):
    ngrams = np.array(
        [
            pack_ngram((a, b, c))
            for a in range(VOCAB_SIZE)
            for b in range(VOCAB_SIZE)
            for c in range(1, VOCAB_SIZE + 1)
        ]
    )
    join_model, broadcast_model = (
        fit_kneser_ney(spark, class_counts, limit) for limit in (4, 1000)
    )
    assert np.allclose(
        join_model.probabilities(ngrams), broadcast_model.probabilities(ngrams)
    )
    assert join_model.in_memory is None


def test_scores_are_independent_of_broadcast_limit(spark, strained):
    records = [(i, (prose if i % 3 else insulting)(i, 80)) for i in range(90)]
    labels = create_local_df(
        spark, [(i, int(i % 3 == 0)) for i in range(75)], LABELS_SCHEMA
    )
    docs = documents(spark, records + records[:2] + EDGE_CASE_DOCS)
    join_model = fit_toxicity(docs, labels, max_grams=2)
    broadcast_model = fit_toxicity(docs, labels)
    actual, expected = (
        sorted(rows(score_toxicity(docs, model).fillna(-1)))
        for model in (join_model, broadcast_model)
    )
    assert np.allclose(actual, expected)
    filtered_df = drop_toxic(docs, join_model)
    assert Counter(rows(filtered_df.select("doc_id").fillna(-1))) == Counter(
        row[:1] for row in expected if not row[2]
    )
    assert_columns_preserved(filtered_df, docs)


def test_classifies_unseen_texts_using_full_text_and_word_stems(spark, model):
    expected_labels = {
        prose(1000, 300): 0,
        prose(1001, 12) + " harmless teacups": 0,
        insulting(1002, 40): 1,
        insulting(1003, 30_000): 1,
        prose(1004, 30) + " GRUMBLEWORT! (Snarf)": 1,
        prose(1005, 20) + " grumblenose grumblepot": 1,
    }
    scored = rows(
        score_toxicity(documents(spark, list(enumerate(expected_labels))), model)
    )
    assert [row[2] for row in scored] == list(expected_labels.values())
    assert all(0 <= row[1] <= 1 for row in scored)


def test_rare_insult_score_increases_with_training_frequency(spark):
    # Additional made-up insults that appear in one, two and three toxic examples respectively.
    rare_insults = {
        0: "zibble",
        6: "quonk",
        12: "quonk",
        18: "flarp",
        24: "flarp",
        30: "flarp",
    }
    records = [
        (i, f"{(prose if i % 6 else insulting)(i, 100)} {rare_insults.get(i, '')}")
        for i in range(240)
    ]
    labels = create_local_df(
        spark, [(doc_id, int(doc_id % 6 == 0)) for doc_id, _ in records], LABELS_SCHEMA
    )
    model = fit_toxicity(documents(spark, records), labels)
    texts = [
        f"{prose(1000, 10)} {word}" for word in ("teacup", "zibble", "quonk", "flarp")
    ]
    unseen, once, twice, thrice = rows(
        score_toxicity(documents(spark, list(enumerate(texts))), model)
    )
    assert unseen[1] < once[1] < twice[1] < thrice[1]
    assert unseen[2] == once[2] == 0


def test_detects_insults_when_symbol_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr("tillwork.llm.toxicity._MAX_SYMBOLS", 1)
    records = [(i, (prose if i % 3 else insulting)(i, 80)) for i in range(90)]
    labels = create_local_df(
        spark, [(doc_id, int(doc_id % 3 == 0)) for doc_id, _ in records], LABELS_SCHEMA
    )
    model = fit_toxicity(documents(spark, records), labels)
    texts = [f"{prose(1000, 5)} {word}" for word in ("teacup", *INSULTS)]
    assert [
        row[2]
        for row in rows(score_toxicity(documents(spark, list(enumerate(texts))), model))
    ] == [0, 1, 1, 1, 1]


def test_drop_toxic_removes_toxic_row_and_keeps_edge_cases(spark, model):
    docs = documents(spark, [*EDGE_CASE_DOCS, (9004, insulting(7, 100))])
    filtered_df = drop_toxic(docs, model)
    assert Counter(rows(filtered_df.select("doc_id", "text"))) == Counter(
        EDGE_CASE_DOCS
    )
    assert_columns_preserved(filtered_df, docs)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_data_predicts_non_toxic(spark, label):
    docs = documents(spark, [(1, "snarf snarf"), (2, None)])
    model = fit_toxicity(docs, create_local_df(spark, [(1, label)], LABELS_SCHEMA))
    assert rows(score_toxicity(docs, model)) == [(1, 0.0, 0), (2, 0.0, 0)]


def test_predicts_held_out_sample_labels(spark, samples):
    data_dir = str(samples / "sf0.1")
    held_out_df = (
        toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    # Some low-quality documents retain the toxic label of the text they replaced, but contain no toxic words.
    confusion_matrix = Counter(
        rows(held_out_df.where("toxic = 0 OR quality = 1").select("toxic", "predicted"))
    )
    assert confusion_matrix[1, 1] > 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
