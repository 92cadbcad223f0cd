"""Tests for models and estimators: accuracy on held-out flights and behaviour on degenerate input."""

import datetime

import numpy as np
import pandas as pd
import pytest

from flightloom.analytics.queries import approx_distinct_aircraft
from flightloom.layout import FLIGHT_KEY
from flightloom.models import late_arrival, queries
from flightloom.models.arrival_delay import fit_carrier_regressions
from flightloom.models.bootstrap import bootstrap_mean_delay_intervals
from flightloom.models.features import get_route_median_miles, with_corrected_miles
from flightloom.models.forecast import backtest_departures
from flightloom.models.outliers import detect_route_outliers
from flightloom.models.regimes import FEATURE_COLUMNS, cluster_airport_days
from flightloom.plans.inputs import current_flights
from flightloom.sources.tables import ONTIME_REPORTS
from flightloom.sql_forms import build_duckdb_sql
from flightloom.streaming.queries import stream_predict_arrival_delay
from tests.builders import create_df
from tests.compare import assert_same_rows, collect_rows, run_sql


def date_from_offset(days: int) -> datetime.date:
    return datetime.date(2015, 1, 1) + datetime.timedelta(days)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def flights(sample_data) -> pd.DataFrame:
    return (
        run_sql(build_duckdb_sql("current_flights"), sample_data)
        .to_pandas()
        .set_index("report_id")
    )


def test_classifier_outperforms_departure_delay_baseline(spark, sample_data, flights):
    test_set = (
        flights[flights.fl_date >= queries.TEST_FROM]
        .dropna(subset=["dep_delay", "arr_delay"])
        .sort_index()
    )
    predictions = (
        to_pandas(queries.late_arrival_classifier(spark, sample_data))
        .set_index("report_id")
        .sort_index()
    )
    assert predictions.is_late.equals(test_set.arr_delay >= 15)
    assert predictions.p_late.between(0, 1).all()
    assert ((predictions.p_late - predictions.is_late) ** 2).mean() <= 0.95 * (
        (test_set.dep_delay >= 15) != predictions.is_late
    ).mean()


def test_classifier_reports_error_metrics_and_scores_edge_cases(
    spark, awkward_data, tmp_path
):
    backtest = late_arrival.backtest(
        current_flights(spark, awkward_data), queries.TEST_FROM, f"{tmp_path}/model"
    )
    backtest.report(f"{tmp_path}/errors")
    predictions = to_pandas(backtest.scored)
    assert predictions.p_late.between(0, 1).all()
    assert spark.read.json(f"{tmp_path}/errors").first().asDict() == pytest.approx(
        {
            "flights": len(predictions),
            "model_error": ((predictions.p_late - predictions.is_late) ** 2).mean(),
            "baseline_error": (predictions.left_late != predictions.is_late).mean(),
        }
    )


def test_taxi_model_outperforms_origin_mean_baseline(spark, sample_data, flights):
    labelled_flights = flights.dropna(subset="taxi_out")
    train_set = labelled_flights[labelled_flights.fl_date < queries.TEST_FROM]
    test_set = labelled_flights[labelled_flights.fl_date >= queries.TEST_FROM]
    baseline = test_set.origin.map(train_set.groupby("origin").taxi_out.mean()).fillna(
        train_set.taxi_out.mean()
    )
    predictions = to_pandas(queries.taxi_out_model(spark, sample_data))
    assert sorted(predictions.report_id) == sorted(test_set.index)
    assert (predictions.predicted_taxi_out >= 0).all()
    mse = ((predictions.predicted_taxi_out - predictions.taxi_out) ** 2).mean()
    assert mse <= 0.98 * ((baseline - test_set.taxi_out) ** 2).mean()


def test_regressions_match_numpy(spark, sample_data, flights):
    expected = []
    complete_cases = flights.dropna(
        subset=["dep_delay", "taxi_out", "distance", "arr_delay"]
    )
    for carrier, group in complete_cases.groupby("unique_carrier"):
        design_matrix = group.assign(one=1)[
            ["one", "dep_delay", "taxi_out", "distance"]
        ]
        coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, group.arr_delay)
        r_squared = 1 - rss / ((group.arr_delay - group.arr_delay.mean()) ** 2).sum()
        expected.append(
            (carrier, len(group), *map(float, coefficients), float(r_squared))
        )
    assert_same_rows(queries.arrival_delay_regression(spark, sample_data), expected)


def test_rank_deficient_regression_returns_nulls(spark):
    def make_flight(carrier, n, taxi_out, arr_delay):
        return dict(
            unique_carrier=carrier,
            dep_delay=n,
            taxi_out=taxi_out,
            distance=n**3,
            arr_delay=arr_delay,
        )

    rows = [
        *(make_flight("collinear", n, 3 * n + 7, n * n) for n in range(9)),
        *(make_flight("too few", n, n * n, n) for n in range(3)),
        *(make_flight("constant", n, n * n, 4) for n in range(1280, 1289)),
    ]
    assert_same_rows(
        fit_carrier_regressions(create_df(spark, ONTIME_REPORTS, rows)),
        [
            ("collinear", 9, *[None] * 5),
            ("too few", 3, *[None] * 5),
            ("constant", 9, 4.0, 0.0, 0.0, 0.0, None),
        ],
    )


def test_bootstrap_intervals_are_deterministic_and_near_reference_percentiles(
    spark, sample_data, flights
):
    intervals = collect_rows(queries.carrier_delay_intervals(spark, sample_data))
    assert_same_rows(
        bootstrap_mean_delay_intervals(
            current_flights(spark, sample_data).repartition(3)
        ),
        intervals,
    )
    daily_totals = (
        flights.dropna(subset="arr_delay")
        .groupby(["unique_carrier", "fl_date"])
        .arr_delay.agg(["count", "sum"])
    )
    assert len(intervals) == flights.unique_carrier.nunique()
    for carrier, flight_count, day_count, mean, lower, upper in intervals:
        counts, delay_sums = daily_totals.loc[carrier].to_numpy().T
        assert (flight_count, day_count, mean) == (
            counts.sum(),
            len(counts),
            delay_sums.sum() / counts.sum(),
        )
        resample_weights = np.random.default_rng(5).multinomial(
            day_count, np.ones(day_count) / day_count, 10_000
        )
        means = resample_weights @ delay_sums / (resample_weights @ counts)
        assert (
            0.01 <= (means <= lower).mean() <= 0.05
            and 0.95 <= (means <= upper).mean() <= 0.99
        )


def test_bootstrap_interval_has_zero_width_for_single_day(spark):
    rows = [
        {"unique_carrier": "Q1", "fl_date": date_from_offset(0), "arr_delay": delay}
        for delay in (1, 2, None)
    ]
    assert collect_rows(
        bootstrap_mean_delay_intervals(create_df(spark, ONTIME_REPORTS, rows))
    ) == [("Q1", 2, 1, 1.5, 1.5, 1.5)]


def test_clusters_are_compact_converged_and_ordered_by_delay(
    spark, sample_data, flights
):
    airport_days = to_pandas(queries.airport_day_clusters(spark, sample_data))
    complete_cases = flights.dropna(subset=["dep_delay", "taxi_out", "arr_delay"])
    assert len(airport_days) == complete_cases.groupby(["origin", "fl_date"]).ngroups
    points = airport_days[list(FEATURE_COLUMNS)].to_numpy()
    centroids = airport_days.groupby("regime")[list(FEATURE_COLUMNS)].mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.mean_arr_delay.is_monotonic_increasing
    )
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == airport_days.regime).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(airport_days)), airport_days.regime].sum()
        <= 0.25 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    "delays", [[], [7, 7], [0] * 200 + [1, 2, 900], [0] * 200 + [1, 2, 3, 900]]
)
def test_at_most_k_distinct_points_get_one_cluster_each(spark, delays):
    rows = [
        {
            "origin": "EAS",
            "fl_date": date_from_offset(n),
            "dep_delay": 0,
            "taxi_out": 9,
            "arr_delay": delay,
        }
        for n, delay in enumerate(delays)
    ]
    regimes_df = (
        cluster_airport_days(create_df(spark, ONTIME_REPORTS, rows))
        .select("regime", "mean_arr_delay")
        .distinct()
    )
    assert_same_rows(regimes_df, list(enumerate(map(float, sorted(set(delays))))))


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_data, flights):
    traffic = pd.crosstab(pd.to_datetime(flights.fl_date), flights.origin).asfreq(
        "D", fill_value=0
    )
    traffic = traffic.loc[:, traffic[:-28].sum() > 0]
    result = to_pandas(queries.airport_traffic_forecast(spark, sample_data))
    assert np.array_equal(
        result.pivot(index="fl_date", columns="origin", values="flights"), traffic[-28:]
    )
    baseline_mse = (
        (traffic[-28:].to_numpy() - np.tile(traffic[-35:-28], (4, 1))) ** 2
    ).mean()
    assert ((result.forecast - result.flights) ** 2).mean() <= 0.95 * baseline_mse


def test_forecast_reproduces_weekly_seasonality_without_data_leakage(spark):
    traffic = [n % 7 + 1 for n in range(45)] + [20] * 28
    rows = [
        {
            "origin": "EAS",
            "unique_carrier": "Q1",
            "fl_date": date_from_offset(n),
            "fl_num": str(fl_num),
        }
        for n, count in enumerate(traffic)
        for fl_num in range(count)
    ]
    new_origin = {
        "origin": "NEW",
        "unique_carrier": "Q1",
        "fl_date": date_from_offset(45),
        "fl_num": "1",
    }
    assert_same_rows(
        backtest_departures(
            create_df(spark, ONTIME_REPORTS, [*rows, *rows, new_origin])
        ),
        [("EAS", date_from_offset(n), 20, float(n % 7 + 1)) for n in range(45, 73)],
    )


def test_streaming_predictions_are_comparable_to_linear_baseline(
    spark, sample_data, flights
):
    labels = run_sql(
        f"""SELECT DISTINCT departure.message_id, arrival.arr_delay
            FROM event_feed departure
            LEFT JOIN ({build_duckdb_sql("current_arrivals")}) arrival USING ({", ".join(FLIGHT_KEY)})
            WHERE departure.event = 'departed' AND departure.dep_delay IS NOT NULL""",
        sample_data,
    ).to_pandas()
    predictions = to_pandas(stream_predict_arrival_delay(spark, sample_data))
    assert sorted(predictions.message_id) == sorted(labels.message_id)
    assert np.isfinite(predictions.predicted_arr_delay).all()
    train_set = flights.dropna(subset=["dep_delay", "arr_delay"])
    test_set = predictions.merge(labels).dropna()
    baseline = np.polyval(
        np.polyfit(train_set.dep_delay, train_set.arr_delay, 1), test_set.dep_delay
    )
    assert ((test_set.predicted_arr_delay - test_set.arr_delay) ** 2).mean() <= 1.1 * (
        (baseline - test_set.arr_delay) ** 2
    ).mean()


def test_aircraft_estimates_are_close_to_exact_counts(spark, sample_data):
    exact_counts = run_sql(
        """SELECT origin, ym, count(*) AS report_count, count(DISTINCT aircraft) AS aircraft
           FROM (SELECT origin, upper(trim(tail_num, ' ')) AS aircraft, unnest([strftime(fl_date, '%Y%m'), 'ALL']) AS ym
                 FROM ontime_reports)
           WHERE aircraft <> '' GROUP BY ALL""",
        sample_data,
    ).to_pandas()
    joined = to_pandas(approx_distinct_aircraft(spark, sample_data)).merge(
        exact_counts, how="outer"
    )
    assert (
        (joined.aircraft_estimate - joined.aircraft).abs()
        <= np.maximum(2, 0.05 * joined.aircraft)
    ).all()


def test_outlier_detection_flags_only_injected_errors(spark):
    def make_flight(report_id, dest="WES", **overrides):
        defaults = {
            "air_time": 100 + report_id % 15,
            "taxi_out": 10 + report_id % 25,
            "taxi_in": 5,
            "distance": 800,
        }
        return {
            "report_id": report_id,
            "origin": "EAS",
            "dest": dest,
            **defaults,
            **overrides,
        }

    injected_errors = [
        make_flight(100, distance=8000),
        make_flight(101, air_time=10, taxi_in=None),
        make_flight(102, "NEW", distance=0),
    ]
    outliers_df = detect_route_outliers(
        create_df(
            spark, ONTIME_REPORTS, [*map(make_flight, range(40)), *injected_errors]
        )
    )
    assert_same_rows(
        outliers_df.select("report_id", "measure", "finding"),
        [
            (100, "distance", "too_high"),
            (101, "air_time", "too_low"),
            (102, "distance", "impossible"),
        ],
    )


def test_outlier_detection_falls_back_to_similar_flights_on_sparse_routes(spark):
    def make_flight(report_id, origin="EAS", dest="WES", **overrides):
        defaults = {
            "air_time": 100 + report_id % 15,
            "taxi_out": 12,
            "taxi_in": 5,
            "distance": 800,
        }
        return {
            "report_id": report_id,
            "origin": origin,
            "dest": dest,
            **defaults,
            **overrides,
        }

    sparse_route_flights = [
        make_flight(100, dest="FEW"),
        make_flight(101, dest="FEW", air_time=1000),
        make_flight(102, dest="FEW", distance=8000),
    ]
    flights = [
        *map(make_flight, range(40)),
        *sparse_route_flights,
        make_flight(103, "NEW", "NEW", taxi_out=400),
    ]
    assert_same_rows(
        detect_route_outliers(create_df(spark, ONTIME_REPORTS, flights)).select(
            "report_id", "measure", "basis"
        ),
        [
            (101, "air_time", "similar"),
            (102, "distance", "similar"),
            (103, "taxi_out", "all"),
        ],
    )


def test_distance_correction_uses_route_median_regardless_of_route_length(spark):
    def make_flights_df(*routes):
        return create_df(
            spark,
            "origin string, dest string, distance int",
            [("EAS", *route) for route in routes],
        )

    route_medians_df = get_route_median_miles(
        make_flights_df(("FAR", 5100), ("FAR", 5100), ("FAR", 51_000), ("HOP", 510))
    )
    expected_miles = {
        ("FAR", 5110): 5110,
        ("FAR", None): 5100,
        ("HOP", 5100): 510,
        ("NEW", 9000): 9000,
        ("NEW", 0): 700,
    }
    assert_same_rows(
        with_corrected_miles(make_flights_df(*expected_miles), route_medians_df).drop(
            "origin"
        ),
        [(*key, expected_miles[key]) for key in expected_miles],
    )


def test_sample_outliers_are_rare_and_include_zero_distances(
    spark, sample_data, flights
):
    outlier_ids = set(to_pandas(queries.unusual_flights(spark, sample_data)).report_id)
    assert set(flights.index[flights.distance == 0]) < outlier_ids
    assert len(outlier_ids) < 0.02 * len(flights)
