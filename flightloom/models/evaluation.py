"""Backtest models using a time-based train/test split."""

import datetime
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from flightloom.workspace import materialize_and_measure

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backtest:
    """Scored test flights, with the mean squared errors of the model and of a simple baseline."""

    scored: DataFrame
    flights: int
    model_error: float | None
    baseline_error: float | None

    def report(self, path: str) -> None:
        """Log the metrics and append them to the directory ``path`` as a single JSON record."""
        metrics = {
            "flights": self.flights,
            "model_error": self.model_error,
            "baseline_error": self.baseline_error,
        }
        log.info("backtest written to %s: %s", path, metrics)
        row = self.scored.sparkSession.range(1, numPartitions=1)
        row.select(
            *(lit(value).alias(name) for name, value in metrics.items())
        ).write.mode("append").json(path)


def split_by_date(
    flights: DataFrame, test_from: datetime.date
) -> tuple[DataFrame, DataFrame]:
    """Split flights into a training set (before ``test_from``) and a test set (on or after it)."""
    return flights.filter(col("fl_date") < test_from), flights.filter(
        col("fl_date") >= test_from
    )


def evaluate(
    scored: DataFrame, label: Column, prediction: Column, baseline: Column
) -> Backtest:
    """Materialize the scored flights and compute the model and baseline mean squared errors in the same pass."""
    materialized, metrics = materialize_and_measure(
        scored,
        flights=count("*"),
        model_error=avg(F.pow(prediction - label, 2)),
        baseline_error=avg(F.pow(baseline - label, 2)),
    )
    return Backtest(materialized, **metrics)
