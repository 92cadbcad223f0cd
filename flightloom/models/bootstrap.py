"""Confidence intervals for mean delays, using a cluster bootstrap by day."""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_date

INTERVAL_SCHEMA = """unique_carrier string, flights bigint, day_count bigint,
    mean_arr_delay double, low_delay double, high_delay double"""
RESAMPLES_PER_BATCH = 200


def bootstrap_mean_delay_intervals(
    flights: DataFrame, confidence: float = 0.95, resamples: int = 4000, seed: int = 0
) -> DataFrame:
    """Return each carrier's mean arrival delay with a bootstrap confidence interval.

    Delays are correlated within a day (e.g. during a storm), so whole days are resampled. This also
    aggregates each carrier to one row per day before the UDF runs. Results are deterministic for a given seed.
    """

    def compute_interval(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
        (carrier,) = key
        counts, minutes = days.sort_values("day")[["flights", "minutes"]].to_numpy().T
        rng = np.random.default_rng([seed, zlib.crc32(carrier.encode())])
        means = []
        for offset in range(0, resamples, RESAMPLES_PER_BATCH):
            sample_idx = rng.integers(
                len(days),
                size=(min(RESAMPLES_PER_BATCH, resamples - offset), len(days)),
            )
            means.extend(
                minutes[sample_idx].sum(axis=1) / counts[sample_idx].sum(axis=1)
            )
        bounds = np.quantile(
            means, [(1 - confidence) / 2, (1 + confidence) / 2], method="inverted_cdf"
        )
        return pd.DataFrame(
            [(carrier, counts.sum(), len(days), minutes.sum() / counts.sum(), *bounds)]
        )

    return (
        flights.where(col("arr_delay").isNotNull())
        .groupBy("unique_carrier", unix_date("fl_date").alias("day"))
        .agg(count("*").alias("flights"), F.sum("arr_delay").alias("minutes"))
        .groupBy("unique_carrier")
        .applyInPandas(compute_interval, INTERVAL_SCHEMA)
    )
