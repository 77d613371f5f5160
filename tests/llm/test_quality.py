"""Tests for the quality model, using synthetic prose and deliberately corrupted text."""

import math
import random
import zlib

import numpy as np
import pytest

from rinkside.llm import positive_unlabelled, quality, recipe
from rinkside.llm.quality import (
    MIN_SCORE,
    fit_quality_model,
    filter_by_quality,
    quality_score,
)
from rinkside.session import create_local_df
from tests.llm.corpus import (
    create_documents_df,
    random_text,
    collect_sorted,
    with_clashing_columns,
)

TEXT_CORRUPTIONS = (
    lambda words: " ".join(f"{word.upper()}!!!" for word in words),
    lambda words: " > ".join(words),
    lambda words: " ".join(words[:4] * (len(words) // 4)),
    lambda words: " ".join(f"{zlib.crc32(word.encode())}" for word in words),
)


def is_high_quality(doc_id):
    return doc_id % 4 != 0


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [random_text(rng, rng.randint(3, 30)) for _ in range(1200)]
    corrupted = (rng.choice(TEXT_CORRUPTIONS)(text.split()) for text in texts)
    return [
        (n, texts[n] if is_high_quality(n) else text)
        for n, text in enumerate(corrupted)
    ]


@pytest.fixture(scope="module")
def model(spark, rows):
    positives = [row for row in rows[:500] if is_high_quality(row[0])]
    return fit_quality_model(
        create_documents_df(spark, positives),
        create_documents_df(spark, rows[:1000]),
        800,
    )


def scores(spark, model, rows):
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    return collect_sorted(docs_df.select("doc_id", quality_score(spark, model)))


def make_two_clusters(rng, size, prior, n_features=5):
    is_positive = rng.random(size) < prior
    points = rng.standard_normal((size, n_features))
    points[:, 0] += 5 * is_positive
    return points, is_positive


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.85])
def test_recovers_prior_and_classes_without_negative_labels(prior):
    rng = np.random.default_rng(1)
    positives = make_two_clusters(rng, 3000, 1)[0]
    unlabelled = make_two_clusters(rng, 3000, prior)[0]
    estimate = positive_unlabelled.estimate_prior(positives, unlabelled)
    assert estimate == pytest.approx(prior, abs=0.03)
    points, is_positive = make_two_clusters(rng, 2000, prior)
    predicted = positive_unlabelled.fit(positives, unlabelled).score(points) >= 0.5
    assert (predicted == is_positive).mean() > 0.96


def test_risk_stays_non_negative_for_overparameterized_model():
    rng = np.random.default_rng(2)
    positives = make_two_clusters(rng, 40, 1, 200)[0]
    unlabelled = make_two_clusters(rng, 80, 0.5, 200)[0]
    classifier = positive_unlabelled.minimize_risk(positives, unlabelled, 0.5)
    negative_losses = [
        -np.log1p(-classifier.score(x)).mean() for x in (unlabelled, positives)
    ]
    assert negative_losses[0] - 0.5 * negative_losses[1] == pytest.approx(0, abs=0.02)


@pytest.mark.parametrize(
    "prior", [0.3, 0.99], ids=["risk above zero", "risk below zero"]
)
def test_risk_gradient_matches_finite_differences(prior):
    rng = np.random.default_rng(3)
    positives = make_two_clusters(rng, 30, 1)[0]
    unlabelled = make_two_clusters(rng, 50, 0.5)[0]
    weights = np.array([1.0, 0.2, -0.3, 0.0, 0.5])

    def objective(w):
        def mean_log_loss(rows, label):
            return sum(math.log1p(math.exp(-label * (row @ w))) for row in rows) / len(
                rows
            )

        neg_risk = mean_log_loss(unlabelled, -1) - prior * mean_log_loss(positives, -1)
        assert (neg_risk < 0) == (prior > 0.5)
        return (
            -neg_risk
            if neg_risk < 0
            else prior * mean_log_loss(positives, 1) + neg_risk
        )

    steps = 1e-6 * np.eye(len(weights))
    expected = [
        (objective(weights + step) - objective(weights - step)) / 2e-6 for step in steps
    ]
    gradient = positive_unlabelled._compute_risk_gradient(
        positives, unlabelled, prior, weights
    )
    assert gradient == pytest.approx(expected, abs=1e-7)


def test_classifies_unseen_documents(spark, rows, model):
    is_correct = [
        (score >= MIN_SCORE) == is_high_quality(n)
        for n, score in scores(spark, model, rows[1000:])
    ]
    assert np.mean(is_correct) >= 0.98
    assert model.classifier.prior == pytest.approx(0.75, abs=0.06)


@pytest.mark.parametrize(
    "lures", [["Casino"], ["Casino", "Tablet", "Ransom", "Dealer"]]
)
def test_detects_spam_from_keywords_alone_regardless_of_keyword_count(
    spark, monkeypatch, lures
):
    monkeypatch.setattr(quality, "WORD_FEATURES", 3)
    rng = random.Random(2)
    keywords = (
        "Sunset" if is_high_quality(n) else lures[n // 4 % len(lures)]
        for n in range(1200)
    )
    rows = [
        (n, f"{random_text(rng, 5)} {word}. {random_text(rng, 5)}")
        for n, word in enumerate(keywords)
    ]
    positives = [row for row in rows[:600] if is_high_quality(row[0])]
    model = fit_quality_model(
        create_documents_df(spark, positives), create_documents_df(spark, rows[:1000])
    )
    is_correct = [
        (score >= MIN_SCORE) == is_high_quality(n)
        for n, score in scores(spark, model, rows[1000:])
    ]
    assert np.mean(is_correct) >= 0.98
    assert len(model.telling_words.hashes) == len(lures) + 1


def test_scoring_and_filtering_handle_edge_cases(spark, rows, model):
    clean, corrupted = rows[1][1], rows[0][1]
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, clean),
        (4, clean),
        (5, clean + f" {corrupted}" * 2000),
    ]
    actual = scores(spark, model, [(None, clean), *edge_cases])
    assert [score for _, score in actual[1:4]] == [0, 0, 0]
    assert actual[0][1] == actual[4][1] == actual[5][1] > MIN_SCORE > actual[6][1]

    docs_df = with_clashing_columns(create_documents_df(spark, edge_cases))
    assert (
        filter_by_quality(docs_df, model).collect()
        == docs_df.filter("doc_id = 4").collect()
    )
    assert filter_by_quality(docs_df.limit(0), model).collect() == []


def test_score_defaults_to_one_half_without_positive_examples(spark, rows):
    untrained_model = fit_quality_model(
        create_documents_df(spark, []), create_documents_df(spark, rows[:10])
    )
    assert scores(spark, untrained_model, rows[:2]) == [(0, 0.5), (1, 0.5)]


def test_training_ignores_held_out_conflicting_and_non_positive_labels(spark, rows):
    def fit_and_score(labels, n_partitions):
        labels_df = create_local_df(spark, labels, "doc_id bigint, quality int")
        model = recipe.fit_from_labels(
            create_documents_df(spark, rows[:300], n_partitions), labels_df
        )
        return scores(spark, model, rows[:20])

    held_out = {n for n in range(300) if zlib.crc32(str(n).encode()) % 5 == 0}
    usable = [(n, 1) for n in range(200) if is_high_quality(n) and n not in held_out]
    ignored = [
        *((n, 1) for n in held_out),
        (None, 1),
        (201, None),
        (204, 0),
        (208, 0),
        (208, 1),
    ]
    assert fit_and_score(usable, 2) == fit_and_score(usable * 2 + ignored, 5)
