"""Tests for the toxicity, language and quality classifiers: gradients, accuracy and edge cases."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reelreach.llm import language, quality_model, toxicity
from reelreach.llm.learning import sigmoid
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    make_labels_df,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

# Made-up insults.
TOXIC_WORDS = ["blorgh", "snarfwit", "yuckle", "wazzop"]
EDGE_CASE_LABELS = [(-1, 1), (-2, None), (-8, 0), (-8, 1), (None, 1), (123_456, 1)]


def assert_gradients(loss_fn, weights, gradients):
    """Check each weight array's gradient against a central finite difference in a random direction."""
    for name, values in weights.items():
        direction = np.random.default_rng(1).normal(size=values.shape) * (values != 0)
        loss_plus, loss_minus = (
            loss_fn({**weights, name: values + step * direction})
            for step in (1e-7, -1e-7)
        )
        assert (loss_plus - loss_minus) / 2e-7 == pytest.approx(
            (gradients[name] * direction).sum(), rel=1e-4, abs=1e-7
        ), name


def insulting(draw, n_words):
    return f"{prose(draw, n_words)} {' '.join(draw.sample(TOXIC_WORDS, 2)).title()}!"


def make_garbled_text(draw, n_words):
    return " ".join(f"{word}###" for word in prose(draw, n_words).split())


def index_by_doc_id(table, *columns):
    return {
        row["doc_id"]: tuple(row[column] for column in columns)
        for row in table.to_pylist()
    }


@pytest.mark.parametrize("overfitted", [False, True])
def test_non_negative_pu_risk_gradients_match_finite_differences(overfitted):
    is_positive = np.arange(12) < 4
    logits = np.random.default_rng(0).normal(size=12) + overfitted * np.where(
        is_positive, 4, -4
    )

    def objective(weights):
        probs = sigmoid(weights["logits"])
        negative_class_risk = (
            probs[~is_positive].mean() - 0.3 * probs[is_positive].mean()
        )
        assert (negative_class_risk < 0) == overfitted
        return (
            -negative_class_risk
            if overfitted
            else 0.3 * (1 - probs[is_positive]).mean() + negative_class_risk
        )

    assert_gradients(
        objective,
        {"logits": logits},
        {"logits": toxicity.risk_gradients(logits, is_positive, 0.3)},
    )


def test_toxicity_model_learns_from_positive_and_unlabelled_data(spark):
    rng = random.Random(0)
    rows = [
        (n, (insulting if n % 5 == 0 else prose)(rng, rng.randint(5, 90)))
        for n in range(600)
    ]
    labels_df = make_labels_df(
        spark, [(n, 1) for n in range(0, 600, 15)] + EDGE_CASE_LABELS
    )
    model = toxicity.train_toxicity_model(
        add_conflicting_columns(make_documents_df(spark, rows + make_edge_case_rows())),
        labels_df,
        prior=0.2,
    )

    rows += [
        (1000, insulting(rng, 3000)),
        (1001, prose(rng, 3000)),
        *make_edge_case_rows(),
    ]
    scored = check_and_drop_conflicting_columns(
        toxicity.with_toxicity(
            add_conflicting_columns(make_documents_df(spark, rows), "toxicity"), model
        )
    )
    scores = {
        doc_id: score
        for doc_id, (score,) in index_by_doc_id(scored, "toxicity").items()
    }
    assert len(scored) == len(rows)
    assert np.mean([(scores[n] >= 0.5) == (n % 5 == 0) for n in range(600)]) > 0.97
    assert scores[1000] > 0.5 > scores[1001]
    assert 0 < scores[-1] == scores[-2] == scores[-3] < 0.5


def test_byte_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = language.init_weights(3, 2, rng)
    weights = {
        name: values.astype(float) + 0.1 * name.endswith("bias")
        for name, values in initial_weights.items()
    }
    windows = rng.integers(256, size=(5, 20))
    labels = rng.integers(3, size=5)

    def loss_fn(perturbed_weights):
        return -np.log(
            language.predict_window_probabilities(perturbed_weights, windows)[
                np.arange(5), labels
            ]
        ).mean()

    assert_gradients(
        loss_fn, weights, language.compute_gradients(weights, windows, labels)
    )


def test_detects_language_from_full_text_of_unseen_documents(spark):
    rng = random.Random(1)

    def make_rows(docs_per_lang):
        return [
            (n, prose(rng, rng.randint(4, 60), lang), lang)
            for n, lang in enumerate([*SYLLABLES] * docs_per_lang)
        ]

    model = language.train_language_model(
        add_conflicting_columns(
            make_documents_df(spark, make_rows(30) + make_edge_case_rows())
        ),
        steps=200,
    )
    test_rows = make_rows(20)
    test_rows += [
        (100, f"{prose(rng, 300)} {prose(rng, 900, 'south')}", "south"),
        (101, test_rows[2][1].upper(), "east"),
    ]
    scored = check_and_drop_conflicting_columns(
        language.with_language(
            add_conflicting_columns(
                make_documents_df(spark, test_rows + make_edge_case_rows())
            ),
            model,
        )
    )
    predictions = index_by_doc_id(scored, "lang_pred", "lang_score")
    assert len(scored) == len(test_rows + make_edge_case_rows())
    assert [predictions[row[0]][0] for row in test_rows] == [
        row[2] for row in test_rows
    ]
    assert predictions[100][1] == pytest.approx(0.75, abs=0.05)
    assert [predictions[n] for n in (-1, -2, -3, -4)] == [("und", 0)] * 4
    assert predictions[-5] == ("north", pytest.approx(1, abs=0.02))


def test_attention_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.3, w.shape)
        for name, w in quality_model.initial_weights(rng).items()
    }
    passages = rng.normal(size=(8, quality_model.N_FEATURES))
    counts = np.array([1, 4, 3])
    labels = np.array([1.0, 0.0, 1.0])

    def loss_fn(perturbed_weights):
        return -np.log(
            np.abs(
                1
                - labels
                - quality_model.forward_pass(perturbed_weights, passages, counts).score
            )
        ).mean()

    assert_gradients(
        loss_fn, weights, quality_model.gradients(weights, passages, counts, labels)
    )


def test_passage_features_cover_full_text_and_are_independent_of_batching():
    texts = [prose(random.Random(n), n).encode() for n in (0, 1, 64, 65, 1000, 1000)]
    batch_features, counts = quality_model.extract_passage_features(texts)
    assert counts.tolist() == [0, 1, 1, 2, 16, 16]
    assert np.array_equal(
        batch_features,
        np.concatenate(
            [quality_model.extract_passage_features([text])[0] for text in texts]
        ),
    )


def test_attention_identifies_low_quality_passage_from_document_labels(spark):
    rng = random.Random(2)

    def make_text(is_good, n_words):
        return prose(rng, n_words) + (
            "" if is_good else f" {make_garbled_text(rng, 70)}"
        )

    train_df = make_documents_df(
        spark,
        [(n, make_text(n % 3, rng.randint(10, 500))) for n in range(240)]
        + make_edge_case_rows(),
    )
    labels_df = make_labels_df(
        spark, [(n, min(n % 3, 1)) for n in range(240)] + EDGE_CASE_LABELS
    )
    model = quality_model.train_quality_model(
        add_conflicting_columns(train_df), labels_df, max_passages=1000, steps=400
    )

    test_rows = [(n, make_text(n % 2, 100 * n + 20)) for n in range(20)]
    scored = check_and_drop_conflicting_columns(
        quality_model.with_quality(
            add_conflicting_columns(
                make_documents_df(spark, test_rows + make_edge_case_rows())
            ),
            model,
        )
    )
    scores = index_by_doc_id(scored, "quality_score")
    assert len(scored) == len(test_rows + make_edge_case_rows())
    assert [round(scores[n][0]) for n in range(20)] == [0, 1] * 10
    assert scores[-1] == scores[-2] == scores[-3] == (0,)
    assert scores[-5][0] > 0.5
    features, counts = quality_model.extract_passage_features(
        [make_text(False, 1200).encode()]
    )
    attention = quality_model.forward_pass(
        model.weights, (features - model.centre) / model.spread, counts
    ).attention
    assert attention[-2:].sum() > 0.5


@pytest.mark.parametrize(
    "rows", [[], [(1, "some words")]], ids=["no documents", "no labels"]
)
def test_returns_default_predictions_without_training_data(spark, rows):
    docs_df = make_documents_df(spark, rows)
    empty_labels_df = make_labels_df(spark, [])
    scored_df = toxicity.with_toxicity(
        docs_df, toxicity.train_toxicity_model(docs_df, empty_labels_df)
    )
    scored_df = quality_model.with_quality(
        scored_df, quality_model.train_quality_model(docs_df, empty_labels_df)
    )
    scored_df = language.with_language(
        scored_df, language.train_language_model(docs_df)
    )
    actual = scored_df.select(
        "toxicity", "quality_score", "lang_pred", "lang_score"
    ).collect()
    assert actual == [(pytest.approx(0, abs=1e-6), 0.5, "und", 0)] * len(rows)
