"""Tests for the toxicity classifier. The "toxic" terms are harmless placeholders made up for the tests."""

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest

from flightloom.llm import toxicity
from flightloom.llm.queries import toxicity_scores
from flightloom.llm.tables import LABELS
from flightloom.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    train,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, create_labels_df, generate_prose

# The first three endings are toxic. The others use the same words in non-toxic combinations.
ENDINGS = [
    "Grumble!",
    "wet sock",
    "old {} boot",
    "sock wet",
    "boot {} old",
    "old boot",
    "wet {} sock",
    "",
]


def example(number: int) -> tuple[int, str]:
    return (
        number,
        f"{generate_prose(number, 20)} {ENDINGS[number % 8].format(generate_prose(number, 1))} {generate_prose(-number, 5)}",
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = create_labels_df(spark, [(n, None, int(n % 8 < 3)) for n in range(800)])
    return fit_toxicity(documents(spark, [*map(example, range(800))]), labels)


def test_training_matches_reference_ftrl_update():
    rng = np.random.default_rng(0)
    rows = [np.unique(rng.integers(0, 12, 5)).astype("<u4") for _ in range(60)]
    labels = np.array([int(3 in row) for row in rows])
    config = TrainingConfig(epochs=1)
    prior_log_odds = math.log((labels.sum() + 0.1) / (61 - labels.sum()))
    z, n = defaultdict(float), defaultdict(float)

    def feature_value(key) -> float:
        if key == "bias":
            return 1
        feature_labels = [label for row, label in zip(rows, labels) if key in row]
        prior = 1 / (1 + math.exp(-prior_log_odds))
        odds = (feature_labels.count(1) + 2 * prior) / (
            feature_labels.count(0) + 2 * (1 - prior)
        )
        return max(math.log(odds) - prior_log_odds, 0.5) ** 2 / 4

    def weight(key) -> float:
        excess = max(abs(z[key]) - (key != "bias") * config.l1, 0)
        return -math.copysign(excess, z[key]) / (
            (config.beta + math.sqrt(n[key])) / config.alpha + config.l2
        )

    for row_index in np.random.default_rng(0).permutation(60):
        weights = {key: weight(key) for key in [*rows[row_index].tolist(), "bias"]}
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(weights[key] * feature_value(key) for key in weights)
                    - prior_log_odds
                )
            )
            - labels[row_index]
        )
        for key in weights:
            gradient = error * feature_value(key)
            z[key] += (
                gradient
                - (math.sqrt(n[key] + gradient**2) - math.sqrt(n[key]))
                / config.alpha
                * weights[key]
            )
            n[key] += gradient**2
    model = train(rows, labels, config)
    expected = {
        key: weight(key) * feature_value(key) for key in range(12) if weight(key)
    }
    assert dict(zip(model.features.tolist(), model.weights)) == pytest.approx(expected)
    assert model.bias == pytest.approx(weight("bias") + prior_log_odds)


def test_learns_sparse_model_of_unigrams_bigrams_and_skip_grams(spark, model):
    unseen = [*map(example, range(1000, 1200))]
    filtered_df = drop_toxic(documents(spark, unseen), model)
    assert filtered_df.columns == documents(spark, unseen).columns
    assert_same_rows(
        filtered_df.select("doc_id", "text"), [row for row in unseen if row[0] % 8 >= 3]
    )
    assert len(model.weights) < 300


def test_detects_inflected_toxic_term_at_end_of_long_text(spark, model):
    rows = [(1, "calm " * 200_000), (2, "calm " * 200_000 + "GRUMBLE, grumbling")]
    assert_same_rows(
        score_toxicity(documents(spark, rows), model).select("doc_id", "toxic"),
        [(1, False), (2, True)],
    )


@pytest.mark.parametrize("stem", ["grum", "pralonx"])
def test_generalizes_to_unseen_inflections_from_few_examples(spark, stem):
    suffixes = [
        "ac",
        "bed",
        "cing",
        "do",
        "ers",
        "fy",
        "gal",
        "hood",
        "ish",
        "jo",
        "ness",
        "ly",
    ]
    toxic_rows = [
        (n, f"{generate_prose(n, 80)} {stem}{suffix}")
        for n, suffix in enumerate(suffixes)
    ]
    docs = documents(
        spark, [*toxic_rows, *((n, generate_prose(n, 80)) for n in range(12, 200))]
    )
    model = fit_toxicity(
        docs, create_labels_df(spark, [(n, None, int(n < 12)) for n in range(3, 100)])
    )
    assert_same_rows(
        score_toxicity(docs, model).filter("toxic").select("doc_id"),
        [(n,) for n in range(12)],
    )


def test_scores_all_edge_case_rows_and_uses_bias_for_empty_text(spark, model):
    scored = collect_rows(score_toxicity(documents(spark, EDGE_CASE_ROWS), model))
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score, _ in scored
    )
    assert [row[1] for row in scored if row[0] in (0, 1, 2)] == pytest.approx(
        [1 / (1 + math.exp(-model.bias))] * 3
    )
    assert len({row for row in scored if row[0] == 20}) == 1
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(n, None, 0) for n, _ in EDGE_CASE_ROWS]])
def test_drops_nothing_without_positive_labels(spark, labels):
    docs = documents(spark, EDGE_CASE_ROWS)
    assert drop_toxic(
        docs, fit_toxicity(docs, create_labels_df(spark, labels))
    ).count() == len(EDGE_CASE_ROWS)


def test_training_sample_respects_max_features(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train", lambda rows, *_: sum(map(len, rows)))
    docs = documents(spark, [*map(example, range(100))])
    labels = create_labels_df(spark, [(n, 1, 0) for n in range(100)])
    assert 800 < fit_toxicity(docs, labels, TrainingConfig(max_features=1000)) <= 1000


def test_held_out_recall_and_false_positive_rate_on_largest_sample(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scores = (
        toxicity_scores(spark, data_dir)
        .join(LABELS.read(spark, data_dir), "doc_id", "left")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scores)
    clean_preds, toxic_preds = (
        [row.predicted for row in scores if row.held_out and row.toxic == label]
        for label in (0, 1)
    )
    assert np.mean(toxic_preds) > 0.85 and np.mean(clean_preds) < 0.01
