"""Sampling and holdout utilities for classifier training data."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, crc32, lit, pmod, xxhash64

from flightloom.workspace import materialize, materialize_and_measure

HASH_RANGE = 1 << 40


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def hash_to_uniform(*columns: str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return pmod(xxhash64(*columns), lit(HASH_RANGE)) / HASH_RANGE


def sample_rows(df: DataFrame, limit: int) -> DataFrame:
    """Deterministically sample up to ``limit`` rows by hash. Inputs within the limit are returned in full."""
    materialized_df, metrics = materialize_and_measure(df, rows=count("*"))
    oversampled_df = materialized_df.filter(
        hash_to_uniform(*df.columns) < 2 * limit / max(metrics["rows"], 1)
    )
    return materialize(
        oversampled_df.orderBy(hash_to_uniform(*df.columns), *df.columns).limit(limit)
    )


def sample_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for a sample of up to ``limit`` documents.

    Labels other than 0 or 1 are ignored. Repeated labels are deduplicated, and documents with
    conflicting labels are dropped.
    """
    consistent_labels = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("label"), F.max(label_col).alias("greatest"))
        .filter(col("label") == col("greatest"))
    )
    return sample_rows(
        consistent_labels.join(docs.select("doc_id"), "doc_id", "semi").select(
            "doc_id", "label"
        ),
        limit,
    )


def join_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto a sample, taking the minimum text if an id has several.

    The sample must have one row per ``doc_id`` and be small enough to broadcast.
    """
    joined = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    return joined.groupBy(*sample.columns).agg(F.min("text").alias("text"))


def sigmoid(values: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function in a numerically stable form that avoids overflow."""
    return np.exp(-np.logaddexp(0, -values))
