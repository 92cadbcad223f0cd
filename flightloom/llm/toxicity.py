"""Toxicity filter: logistic regression on hashed word features, trained with FTRL-proximal (McMahan et al., 2013).

The features of a text are its distinct unigrams, bigrams, skip-grams and word stems. Stems let inflected
forms share weights. Features are not normalized by length, so an insult contributes equally to long and
short documents. Feature values grow with their log-count ratio in the labelled sample, following Wang and
Manning (2012), so the model learns rare toxic terms before it overfits to words that co-occur by chance.
"""

from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length

from flightloom.llm.labels import hash_to_uniform, sample_labels, sigmoid, join_texts
from flightloom.llm.shingles import sorted_distinct
from flightloom.llm.shipping import broadcast_lazy
from flightloom.llm.words import Words, hash_ngrams, hash_strings, make_text_udf
from flightloom.workspace import materialize

# Offsets of the additional words in each n-gram type: unigram, bigram and one-word skip-gram.
NGRAM_OFFSETS = ((), (1,), (2,))
# Stem boundaries are unknown, so word prefixes of each of these lengths are used as features.
STEM_LENGTHS = (4, 5, 6, 7)
# Additive smoothing count per feature, split between the classes according to the sample's base rate.
PRIOR_PSEUDOCOUNT = 2
# Floor on the log-count ratio. Non-toxic features get a small value, so benign text cannot outweigh an insult.
MIN_LOG_RATIO = 0.5
FEATURE_DTYPE = np.dtype("<u4")
PREFILTER_SIZE = 1 << 20
# Collect and scan the sample in this many chunks to avoid holding two copies in memory.
PARTS = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Limits on the labelled sample (row count and total feature count) and FTRL hyperparameters.

    Regularization penalties apply per epoch, so increasing ``epochs`` does not reduce sparsity.
    """

    max_rows: int = 12_000
    max_features: int = 16_000_000
    epochs: int = 5
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.3
    l2: float = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic model: sorted feature hashes, their non-zero log-odds weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        words, hashes = _hash_features(texts)
        prefilter = np.zeros(PREFILTER_SIZE, bool)
        prefilter[self.features % PREFILTER_SIZE] = True
        word_idx, type_idx = np.nonzero(prefilter[hashes % PREFILTER_SIZE])
        feature_idx, is_known = _lookup_sorted(
            self.features, hashes[word_idx, type_idx]
        )
        size = max(len(self.features), 1)
        matches = sorted_distinct(words.rows[word_idx[is_known]] * size + feature_idx)
        return pa.array(
            sigmoid(
                np.bincount(matches // size, self.weights[matches % size], len(texts))
                + self.bias
            )
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a sample of documents with a ``toxic`` label of 0 or 1, using only their full text for features.

    If there are no labels, the model has no weights and classifies nothing as toxic.
    """
    sample = join_texts(sample_labels(docs, labels, "toxic", config.max_rows), docs)
    features = make_text_udf(_extract_feature_sets, "binary")("text").alias("features")
    examples = materialize(
        sample.select(hash_to_uniform("doc_id").alias("turn"), "label", features)
    )
    sizes = (
        examples.select("turn", length("features").alias("size"))
        .toArrow()
        .sort_by("turn")
    )
    exceeds_limit = (
        np.cumsum(sizes["size"].to_numpy())
        > config.max_features * FEATURE_DTYPE.itemsize
    )
    selected = examples.filter(
        col("turn") < sizes["turn"].to_numpy()[exceeds_limit].min(initial=1)
    )
    selected = sorted(selected.coalesce(PARTS).toLocalIterator())
    rows = [np.frombuffer(example.features, FEATURE_DTYPE) for example in selected]
    return train(rows, np.array([example.label for example in selected]), config)


def train(
    rows: list[np.ndarray], labels: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Run FTRL-proximal on sorted feature sets. Features seen only once are dropped; the bias has no L1 penalty."""
    vocabulary = _find_recurring_features(rows)
    coordinates = [
        np.append(_lookup_sorted(vocabulary, row)[0], len(vocabulary)).astype(np.int32)
        for row in rows
    ]
    z, squared_gradients = np.zeros((2, len(vocabulary) + 1))
    prior_logit = np.log((labels.sum() + 0.1) / (len(labels) - labels.sum() + 1))
    values = _compute_feature_values(coordinates, labels, len(z), prior_logit)

    def compute_weights(active: np.ndarray, elapsed_epochs: float) -> np.ndarray:
        l1 = config.l1 * max(elapsed_epochs, 1)
        l2 = config.l2 * max(elapsed_epochs, 1)
        thresholded = z[active]
        thresholded[:-1] -= np.clip(thresholded[:-1], -l1, l1)
        return -thresholded / (
            (config.beta + np.sqrt(squared_gradients[active])) / config.alpha + l2
        )

    shuffle = np.random.default_rng(0).permutation
    for step, row in enumerate(
        np.concatenate([shuffle(len(rows)) for _ in range(config.epochs)])
    ):
        active = coordinates[row].astype(np.intp)
        weights = compute_weights(active, step / len(rows))
        inputs = values[active]
        gradient = (
            sigmoid((weights * inputs).sum() + prior_logit) - labels[row]
        ) * inputs
        prev_squared = squared_gradients[active]
        z[active] += (
            gradient
            - (np.sqrt(prev_squared + gradient**2) - np.sqrt(prev_squared))
            / config.alpha
            * weights
        )
        squared_gradients[active] = prev_squared + gradient**2
    weights = compute_weights(np.arange(len(z)), config.epochs) * values
    nonzero_idx = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        vocabulary[nonzero_idx], weights[nonzero_idx], float(weights[-1] + prior_logit)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and a ``toxic`` flag (``score >= threshold``) for each row.

    Rows are scored independently, regardless of ``doc_id`` and without a shuffle. Null or empty text is
    scored using only the bias. Empty input returns an empty DataFrame.
    """
    scored = docs.select("doc_id", _score(docs, model).alias("score"))
    return scored.withColumn("toxic", col("score") >= threshold)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` flags as toxic, preserving all columns."""
    return docs.filter(_score(docs, model) < threshold)


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = broadcast_lazy(
        docs.sparkSession, ToxicityModel, model.features, model.weights, model.bias
    )
    return make_text_udf(
        lambda texts: broadcast_model.value.probabilities(texts), "double"
    )("text")


def _hash_features(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Lowercase and tokenize on whitespace and punctuation. Return the words and a row of feature hashes for each."""
    words = Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )
    hashes = words.hashes()
    remaining = words.remaining()
    stems = (
        hash_strings(pc.utf8_slice_codeunits(words.vocabulary, 0, n))[words.codes]
        for n in STEM_LENGTHS
    )
    ngrams = (hash_ngrams(hashes, remaining, offsets) for offsets in NGRAM_OFFSETS)
    return words, np.column_stack(
        [column.astype(FEATURE_DTYPE) for column in chain(stems, ngrams)]
    )


def _extract_feature_sets(texts: pa.Array) -> pa.Array:
    words, hashes = _hash_features(texts)
    return pa.array(
        [sorted_distinct(hashes[a:b]).tobytes() for a, b in pairwise(words.offsets())],
        pa.binary(),
    )


def _compute_feature_values(
    coordinates: list[np.ndarray], labels: np.ndarray, size: int, prior_logit: float
) -> np.ndarray:
    """Return ``(max(log-count ratio, MIN_LOG_RATIO) / 2) ** 2`` for each feature, followed by 1 for the bias."""
    counts = np.zeros((2, size), np.float32)
    for active, label in zip(coordinates, labels):
        counts[label, active] += 1
    clean = counts[0] + PRIOR_PSEUDOCOUNT * sigmoid(-prior_logit)
    toxic = counts[1] + PRIOR_PSEUDOCOUNT * sigmoid(prior_logit)
    values = (np.maximum(np.log(toxic / clean) - prior_logit, MIN_LOG_RATIO) / 2) ** 2
    values[-1] = 1
    return values


def _find_recurring_features(rows: list[np.ndarray]) -> np.ndarray:
    """Return the features that occur in more than one row, in ascending order. Each row must be sorted."""
    bounds = (np.arange(1, PARTS) * (2**32 // PARTS)).astype(FEATURE_DTYPE)
    splits = [[0, *np.searchsorted(row, bounds).tolist(), len(row)] for row in rows]
    recurring = [np.empty(0, FEATURE_DTYPE)]
    for i in range(PARTS):
        features = np.sort(
            np.concatenate(
                [
                    recurring[0],
                    *(row[idx[i] : idx[i + 1]] for row, idx in zip(rows, splits)),
                ]
            )
        )
        recurring.append(sorted_distinct(features[1:][features[1:] == features[:-1]]))
    return np.concatenate(recurring)


def _lookup_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices in ``sorted_values`` of the matching keys, and a mask of which keys were found."""
    indices = np.searchsorted(sorted_values, keys)
    is_found = indices < len(sorted_values)
    is_found[is_found] = sorted_values[indices[is_found]] == keys[is_found]
    return indices[is_found], is_found
