"""Predict late arrival probability with logistic regression on features available at departure."""

import datetime
import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, cos, floor, lit, sin

from flightloom.layout import LATE_THRESHOLD_MINUTES
from flightloom.models.evaluation import Backtest, evaluate, split_by_date
from flightloom.models.features import (
    RouteModel,
    clamp,
    departure_hour,
    get_route_median_miles,
    with_corrected_miles,
)
from flightloom.workspace import materialize

# Departure delays are clamped to this range for training and scoring. The outcome is nearly certain
# outside it, and clamping prevents a few extreme delays from flattening the logistic curve.
DELAY_CLAMP_BOUNDS = (-30, 90)
MILES_PER_BAND = 500

# One pseudo-observation per class keeps the fit well-defined when the training data is empty or has only one class.
PRIOR_SAMPLES_SQL = "VALUES (0, 12, 1, 0D, 1), (30, 12, 1, 1D, 1) AS prior(delay, hour, distance_band, label, count)"


def _input_columns() -> dict[str, Column]:
    return {
        "delay": clamp(coalesce("dep_delay", lit(0)), *DELAY_CLAMP_BOUNDS),
        "hour": departure_hour(),
        "distance_band": floor(col("miles") / MILES_PER_BAND),
    }


def _build_features() -> Column:
    """Build the feature vector, encoding the hour with two harmonics to capture the morning and evening peaks."""
    angle = col("hour") * (2 * math.pi / 24)
    fourier_terms = [
        func(angle * harmonic) for harmonic in (1, 2) for func in (sin, cos)
    ]
    return array_to_vector(array("delay", "distance_band", *fourier_terms))


def _is_late() -> Column:
    return col("arr_delay") >= LATE_THRESHOLD_MINUTES


def train(flights: DataFrame) -> RouteModel:
    """Fit on one weighted row per combination of inputs to avoid rescanning the flights on each iteration."""
    inputs = _input_columns()
    routes = get_route_median_miles(flights)
    aggregated = (
        with_corrected_miles(flights.filter(col("arr_delay").isNotNull()), routes)
        .withColumns(inputs)
        .groupBy(*inputs, _is_late().cast("double").alias("label"))
        .count()
        .unionByName(flights.sparkSession.sql(PRIOR_SAMPLES_SQL))
    )
    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=1e-4, tol=1e-4
    )
    return RouteModel(
        estimator.fit(
            materialize(aggregated).withColumn("features", _build_features())
        ),
        routes,
    )


def predict(model: RouteModel, flights: DataFrame) -> DataFrame:
    """Add ``p_late`` to flights."""
    inputs = with_corrected_miles(flights, model.routes).withColumns(_input_columns())
    scored = model.fitted.transform(inputs.withColumn("features", _build_features()))
    return scored.select(
        *flights.columns, vector_to_array(col("probability"))[1].alias("p_late")
    )


def backtest(flights: DataFrame, test_from: datetime.date, model_path: str) -> Backtest:
    """Train on flights before ``test_from``, save the model to a new directory, then reload it to score the rest.

    The baseline predicts a late arrival if and only if the flight departed late.
    """
    train_df, test_df = split_by_date(
        flights.dropna(subset=["dep_delay", "arr_delay"]), test_from
    )
    train(train_df).save(model_path)
    scored = predict(
        RouteModel.load(flights.sparkSession, model_path, LogisticRegressionModel),
        test_df,
    ).select(
        "report_id",
        _is_late().alias("is_late"),
        "p_late",
        (col("dep_delay") >= LATE_THRESHOLD_MINUTES).alias("left_late"),
    )
    return evaluate(
        scored,
        col("is_late").cast("double"),
        col("p_late"),
        col("left_late").cast("double"),
    )
