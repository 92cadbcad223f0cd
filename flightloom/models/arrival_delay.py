"""Arrival delay models, in minutes: explanatory regressions per carrier and prediction at departure."""

from fractions import Fraction
from itertools import combinations_with_replacement

import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, pandas_udf

from flightloom.models.features import (
    RouteModel,
    get_route_median_miles,
    with_corrected_miles,
)
from flightloom.workspace import materialize

PREDICTORS = ("dep_delay", "taxi_out", "distance")
FIT_COLUMNS = ("intercept", "per_dep_delay", "per_taxi_out", "per_mile", "r_squared")

# The terms are the intercept, the predictors and arrival delay. Fitting needs the sum of each pairwise product.
TERM_COUNT = len(PREDICTORS) + 2
TERM_PAIRS = tuple(combinations_with_replacement(range(TERM_COUNT), 2))

# Two pseudo-observations with negligible weight. With no training data, the prediction is the departure delay.
PRIOR_FLIGHTS_SQL = "VALUES (0, 700, 1E-6, 0D), (60, 700, 1E-6, 60D) AS prior(dep_delay, miles, flights, label)"


def fit_carrier_regressions(flights: DataFrame) -> DataFrame:
    """Fit a least squares regression of arrival delay on departure delay, taxi-out time and distance per carrier.

    Spark aggregates each carrier to fifteen exact sums. Solving with rational arithmetic distinguishes
    a singular system from one that is only ill-conditioned.
    """
    terms = [lit(1), *(col(name).cast("bigint") for name in (*PREDICTORS, "arr_delay"))]
    sums = array(
        *(F.sum((terms[i] * terms[j]).cast("decimal(28, 0)")) for i, j in TERM_PAIRS)
    )

    @pandas_udf(", ".join(f"{name} double" for name in FIT_COLUMNS))
    def solve(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_solve_least_squares(row) for row in batch],
            columns=FIT_COLUMNS,
            dtype=float,
        )

    return (
        flights.dropna(subset=[*PREDICTORS, "arr_delay"])
        .groupBy("unique_carrier")
        .agg(count("*").alias("flights"), sums.alias("sums"))
        .select("unique_carrier", "flights", solve("sums").alias("fit"))
        .select("unique_carrier", "flights", "fit.*")
    )


def _solve_least_squares(sums) -> list[float | None]:
    """Solve by Gauss-Jordan elimination. The last column yields the coefficients, then the residual sum of squares."""
    products = dict(zip(TERM_PAIRS, map(Fraction, sums)))
    matrix = [
        [products[min(i, j), max(i, j)] for j in range(TERM_COUNT)]
        for i in range(TERM_COUNT)
    ]
    ss_total = matrix[-1][-1] - matrix[0][-1] ** 2 / matrix[0][0]
    for step in range(TERM_COUNT - 1):
        if not matrix[step][step]:
            return [None] * len(FIT_COLUMNS)
        pivot_row = [value / matrix[step][step] for value in matrix[step]]
        matrix = [
            [
                value - row[step] * pivot_value
                for value, pivot_value in zip(row, pivot_row)
            ]
            for row in matrix
        ]
        matrix[step] = pivot_row
    *coefficients, ss_residual = (row[-1] for row in matrix)
    r_squared = float(1 - ss_residual / ss_total) if ss_total else None
    return [*map(float, coefficients), r_squared]


def _feature_vector() -> Column:
    return array_to_vector(array("dep_delay", "miles").cast("array<double>"))


def train(flights: DataFrame) -> RouteModel:
    """Fit a linear model of arrival delay on the fields in a departure message: departure delay and distance."""
    routes = get_route_median_miles(flights)
    aggregated = (
        with_corrected_miles(flights.dropna(subset=["dep_delay", "arr_delay"]), routes)
        .groupBy("dep_delay", F.round(col("miles").cast("bigint"), -1).alias("miles"))
        .agg(count("*").alias("flights"), avg("arr_delay").alias("label"))
        .unionByName(flights.sparkSession.sql(PRIOR_FLIGHTS_SQL))
    )
    estimator = LinearRegression(
        weightCol="flights",
        predictionCol="predicted_arr_delay",
        regParam=1e-6,
        solver="normal",
    )
    return RouteModel(
        estimator.fit(
            materialize(aggregated).withColumn("features", _feature_vector())
        ),
        routes,
    )


def predict(model: RouteModel, departures: DataFrame) -> DataFrame:
    """Add ``predicted_arr_delay`` to a batch or stream of departures that have a ``dep_delay``."""
    scored = model.fitted.transform(
        with_corrected_miles(departures, model.routes).withColumn(
            "features", _feature_vector()
        )
    )
    return scored.select(*departures.columns, "predicted_arr_delay")
