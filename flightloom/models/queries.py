"""Entry points that train and evaluate the models on the tables in a data directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from flightloom.models import late_arrival, taxi_out
from flightloom.models.arrival_delay import fit_carrier_regressions
from flightloom.models.bootstrap import bootstrap_mean_delay_intervals
from flightloom.models.forecast import backtest_departures
from flightloom.models.outliers import detect_route_outliers
from flightloom.models.regimes import cluster_airport_days
from flightloom.plans.inputs import current_flights
from flightloom.sources.tables import ONTIME_REPORTS
from flightloom.workspace import make_unique_path

TEST_FROM = datetime.date(2016, 1, 1)


def late_arrival_classifier(
    spark: SparkSession, data_dir: str, test_from: datetime.date = TEST_FROM
) -> DataFrame:
    """Train and save a model on flights before ``test_from``, and return late arrival probabilities for the rest."""
    output_dir = make_unique_path(spark, "late-arrival")
    backtest = late_arrival.backtest(
        current_flights(spark, data_dir), test_from, f"{output_dir}/model"
    )
    backtest.report(f"{output_dir}/errors")
    return backtest.scored.select("report_id", "is_late", "p_late")


def taxi_out_model(
    spark: SparkSession, data_dir: str, test_from: datetime.date = TEST_FROM
) -> DataFrame:
    """Train on flights before ``test_from``, and return actual and predicted taxi-out times for the rest."""
    backtest = taxi_out.backtest(current_flights(spark, data_dir), test_from)
    backtest.report(make_unique_path(spark, "taxi-out-errors"))
    return backtest.scored.select("report_id", "taxi_out", "predicted_taxi_out")


def arrival_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress arrival delay on departure delay, taxi-out time and distance for each carrier."""
    return fit_carrier_regressions(current_flights(spark, data_dir))


def carrier_delay_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 95% confidence interval for each carrier's mean arrival delay."""
    return bootstrap_mean_delay_intervals(current_flights(spark, data_dir))


def airport_day_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airport-days into five operating regimes, ordered from least to most delayed."""
    return cluster_airport_days(current_flights(spark, data_dir))


def airport_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual daily departures and out-of-sample forecasts per airport for the last four weeks."""
    return backtest_departures(ONTIME_REPORTS.read(spark, data_dir))


def unusual_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-route outliers in air time, taxi time and distance that are likely to be reporting errors."""
    return detect_route_outliers(current_flights(spark, data_dir))
