"""Document quality filtering with a Bradley-Terry model trained on pairwise preferences.

A document's *strength* is a weighted sum of its features. The probability that one document is preferred
to another is the sigmoid of their strength difference, so the weights are fitted by logistic regression on
feature differences. Documents below a corpus-wide strength quantile are rejected.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    exp,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from flightloom.llm.labels import sample_rows, sample_labels, sigmoid, join_texts
from flightloom.llm.text_features import extract_text_features
from flightloom.llm.words import make_text_udf
from flightloom.workspace import materialize

# Number of piecewise-linear segments per feature, each with its own slope.
LINEAR_SEGMENTS = 4
RIDGE, CALIBRATION_RIDGE = 0.1, 0.01
BINS_PER_UNIT = 256
# Default strength for every text when there is no training data.
UNTRAINED_STRENGTH = 5.0


@dataclass(frozen=True)
class Ranker:
    """Fitted model parameters, calibrated so that strength is also the log-odds of the preferred class."""

    lowest: np.ndarray | float = 0.0
    ranges: np.ndarray | float = 1.0
    weights: np.ndarray | float = 0.0
    intercept: float = UNTRAINED_STRENGTH

    def strength(self, text: Column | str) -> Column:
        """Compute the strength of the full text. It is bounded because features are clipped to their training range."""

        def predict_strengths(texts: pa.Array) -> pa.Array:
            features = _expand_piecewise_features(
                extract_text_features(texts), self.lowest, self.ranges
            )
            return pa.array((features * self.weights).sum(axis=1) + self.intercept)

        return make_text_udf(predict_strengths, "double")(text)


def build_preference_pairs(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, pairs_per_doc: int = 3
) -> DataFrame:
    """Pair each labelled document with ``pairs_per_doc`` samples from the opposite ``quality`` class.

    Returns ``winner_id`` and ``loser_id``. Uses at most ``max_rows`` labelled documents, and returns no
    pairs if they all have the same label.
    """
    sample = sample_labels(docs, labels, "quality", max_rows)
    label_window = Window.partitionBy("label").orderBy("doc_id")
    indexed_sample = sample.withColumn("number", row_number().over(label_window) - 1)
    class_counts = dict(sample.groupBy("label").count().collect())
    is_positive = col("label") == 1
    opposite_class_count = when(is_positive, class_counts.get(0, 1)).otherwise(
        class_counts.get(1, 1)
    )
    pairing_keys = sample.withColumn(
        "round", explode(sequence(lit(1), lit(pairs_per_doc)))
    ).select(
        col("doc_id").alias("challenger"),
        (1 - col("label")).alias("label"),
        pmod(xxhash64("doc_id", "round"), opposite_class_count).alias("number"),
    )
    return pairing_keys.join(broadcast(indexed_sample), ["label", "number"]).select(
        when(is_positive, col("doc_id"))
        .otherwise(col("challenger"))
        .alias("winner_id"),
        when(is_positive, col("challenger")).otherwise(col("doc_id")).alias("loser_id"),
    )


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = 60_000
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` pairs of ``winner_id`` and ``loser_id``.

    Features are derived from text only. Duplicate pairs count each time, and pairs with a null or unknown id
    are ignored. With no valid pairs, the ranker gives all texts the same strength and keeps them all.
    """
    pairs = sample_rows(preferences.select("winner_id", "loser_id").dropna(), max_pairs)
    paired_ids = pairs.select(
        explode(array("winner_id", "loser_id")).alias("doc_id")
    ).distinct()
    features_udf = make_text_udf(
        lambda texts: pa.array([*extract_text_features(texts)], pa.list_(pa.float64())),
        "array<double>",
    )
    doc_features = join_texts(paired_ids, docs).select(
        "doc_id", features_udf("text").alias("measures")
    )
    doc_features, pairs = doc_features.toArrow().sort_by("doc_id"), pairs.toArrow()
    ids, pairs = doc_features["doc_id"].to_numpy(), np.column_stack(
        [column.to_numpy() for column in pairs.columns]
    )
    winners, losers = np.searchsorted(ids, pairs[np.isin(pairs, ids).all(axis=1)]).T
    if not len(winners):
        return Ranker()

    raw_features = np.stack(doc_features["measures"].to_numpy())
    minimums = raw_features.min(axis=0)
    ranges = np.maximum(np.ptp(raw_features, axis=0), 1e-9)
    features = _expand_piecewise_features(raw_features, minimums, ranges)
    weights = _fit_logistic_regression(features[winners] - features[losers], RIDGE)
    # Pairwise differences do not identify the intercept. Calibrate it so that zero means even odds of winning.
    strengths = features @ weights
    centred = np.column_stack([strengths - strengths.mean(), np.ones(len(ids))])
    calibration_features = np.vstack(
        [centred[np.unique(winners)], -centred[np.unique(losers)]]
    )
    slope, intercept = _fit_logistic_regression(calibration_features, CALIBRATION_RIDGE)
    slope = max(slope, 1)
    return Ranker(
        minimums, ranges, slope * weights, intercept - slope * strengths.mean()
    )


def score_quality(
    docs: DataFrame,
    ranker: Ranker,
    reject_share: float | None = None,
    threshold: float = 0.3,
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and a ``kept`` flag (``score >= threshold``) for each row.

    The score is the sigmoid of the strength, shifted so that the ``reject_share`` quantile of all rows
    falls at the threshold. ``reject_share`` defaults to the model's expected fraction of low-quality rows,
    so almost nothing is rejected from a clean corpus.

    Null or empty text is scored with all-zero raw features. Rows with equal strength are kept or rejected
    together, and every row counts regardless of ``doc_id``. Empty input returns an empty DataFrame.
    """
    strengths = materialize(
        docs.select("doc_id", ranker.strength("text").alias("strength"))
    )
    score = _score(
        col("strength"), _calibrate_shift(strengths, reject_share, threshold)
    )
    return strengths.select(
        "doc_id", score.alias("score"), (score >= threshold).alias("kept")
    )


def drop_low_quality(
    docs: DataFrame,
    ranker: Ranker,
    reject_share: float | None = None,
    threshold: float = 0.3,
) -> DataFrame:
    """Return the rows that :func:`score_quality` keeps, with all columns. Texts are read twice but never shuffled."""
    shift = _calibrate_shift(
        docs.select(ranker.strength("text").alias("strength")), reject_share, threshold
    )
    return docs.filter(_score(ranker.strength("text"), shift) >= threshold)


def _expand_piecewise_features(
    raw_features: np.ndarray, minimums: np.ndarray, ranges: np.ndarray
) -> np.ndarray:
    scaled = (raw_features - minimums) / ranges * LINEAR_SEGMENTS
    return np.hstack(
        [np.clip(scaled - segment, 0, 1) for segment in range(LINEAR_SEGMENTS)]
    )


def _fit_logistic_regression(features: np.ndarray, ridge: float) -> np.ndarray:
    """Fit L2-regularised logistic regression with all labels positive, using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(features @ weights)).sum() + ridge / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    while True:
        residuals = sigmoid(-(features @ weights))
        hessian = (
            features.T * (residuals * (1 - residuals))
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.lstsq(hessian, residuals @ features - ridge * weights)[0]
        previous_loss = loss(weights)
        while (new_loss := loss(weights + step)) > previous_loss:
            step /= 2
        weights += step
        if previous_loss - new_loss < 1e-6:
            return weights


def _calibrate_shift(
    strengths: DataFrame, reject_share: float | None, threshold: float
) -> float:
    """Find the smallest shift that puts the threshold at the reject quantile, using a bounded strength histogram."""
    histogram = (
        strengths.groupBy(floor(col("strength") * BINS_PER_UNIT)).count().collect()
    )
    bins, counts = np.array(sorted(histogram), float).reshape(-1, 2).T
    expected_rejects = counts @ sigmoid(-(bins + 0.5) / BINS_PER_UNIT)
    target_rejects = (
        expected_rejects if reject_share is None else reject_share * counts.sum()
    )
    rejected_bins = np.abs(np.append(0, np.cumsum(counts)) - target_rejects).argmin()
    last_rejected, first_kept = np.concatenate([[-np.inf], bins, [np.inf]])[
        rejected_bins:
    ][:2]
    logit = math.log(threshold / (1 - threshold))
    return logit - float(
        np.clip(
            logit,
            (last_rejected + 1) / BINS_PER_UNIT,
            first_kept / BINS_PER_UNIT - 1e-9,
        )
    )


def _score(strength: Column, shift: float) -> Column:
    return 1 / (1 + exp(-(strength + shift)))
