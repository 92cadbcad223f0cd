"""Additive model of taxi-out time with effects for hour, airport, departure delay and carrier."""

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit

from flightloom.models.evaluation import Backtest, evaluate, split_by_date
from flightloom.models.features import departure_hour
from flightloom.operators.partitioning import broadcast_if_small
from flightloom.workspace import materialize_and_measure

DEFAULT_TAXI_OUT_MINUTES = 15.0
DELAY_BAND_STARTS = (0, 15, 30, 60, 120)

# Effects are fitted in order, each on the residuals of the previous ones. The values are pseudocounts
# added to each group's flight count, which shrink the effects of small groups toward zero.
EFFECT_SMOOTHING = {
    ("hour",): 20,
    ("origin",): 5,
    ("delay_band",): 20,
    ("unique_carrier",): 200,
    ("origin", "hour"): 200,
}
BASELINE_SMOOTHING = {("origin",): 0}


def _input_columns() -> dict[str, Column]:
    delay = coalesce("dep_delay", lit(0))
    return {
        "hour": departure_hour(),
        "delay_band": sum((delay >= start).cast("int") for start in DELAY_BAND_STARTS),
    }


@dataclass(frozen=True)
class TaxiOutModel:
    """Additive model consisting of a global mean and lookup tables with one ``effect`` per group."""

    mean: float
    effects: Sequence[DataFrame] = ()

    def predict(self, flights: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted taxi-out minutes as ``output_col``. Groups unseen in training have zero effect."""
        estimated = self.estimate(flights.withColumns(_input_columns()))
        return estimated.select(
            *flights.columns, greatest("estimate", lit(0.0)).alias(output_col)
        )

    def estimate(self, df: DataFrame) -> DataFrame:
        """Add ``estimate``, the global mean plus all effects. ``df`` must contain the model's input columns."""
        df = df.withColumn("estimate", lit(self.mean))
        for table in self.effects:
            df = df.join(table, table.drop("effect").columns, "left")
            df = df.withColumn(
                "estimate", col("estimate") + coalesce("effect", lit(0))
            ).drop("effect")
        return df


def train(
    flights: DataFrame, *smoothing_configs: Mapping[tuple[str, ...], int]
) -> list[TaxiOutModel]:
    """Fit one model per smoothing config, sharing a single aggregation of taxi-out minutes by input combination."""
    inputs = _input_columns()
    aggregated, metrics = materialize_and_measure(
        flights.withColumns(inputs)
        .filter(col("taxi_out").isNotNull())
        .groupBy("origin", "unique_carrier", *inputs)
        .agg(count("*").alias("flights"), F.sum("taxi_out").alias("minutes")),
        mean=coalesce(
            F.sum("minutes") / F.sum("flights"), lit(DEFAULT_TAXI_OUT_MINUTES)
        ),
    )
    residual_sum = F.sum(col("minutes") - col("flights") * col("estimate"))
    models = []
    for config in smoothing_configs:
        model = TaxiOutModel(metrics["mean"])
        for keys, pseudocount in config.items():
            effect = (residual_sum / (F.sum("flights") + pseudocount)).alias("effect")
            table = broadcast_if_small(
                model.estimate(aggregated).groupBy(*keys).agg(effect)
            )
            model = TaxiOutModel(model.mean, (*model.effects, table))
        models.append(model)
    return models


def backtest(flights: DataFrame, test_from: datetime.date) -> Backtest:
    """Train on flights before ``test_from`` and score the rest. The baseline is the mean taxi-out time per origin."""
    train_df, test_df = split_by_date(
        flights.filter(col("taxi_out").isNotNull()), test_from
    )
    model, baseline = train(train_df, EFFECT_SMOOTHING, BASELINE_SMOOTHING)
    scored = baseline.predict(
        model.predict(test_df, "predicted_taxi_out"), "origin_mean"
    )
    columns = ("taxi_out", "predicted_taxi_out", "origin_mean")
    return evaluate(scored.select("report_id", *columns), *map(col, columns))
