"""One small test case per report and audit, with hand-computed expected results for boundary conditions."""

import datetime
import math

import pytest

from flightloom.catalog import all_queries
from flightloom.layout import HEADER
from tests.builders import (
    make_airport_line,
    make_airport_tables,
    make_flight_line,
    number_lines,
    utc,
    write_tables,
)
from tests.compare import assert_same_rows

FLIGHT = {"unique_carrier": "Q1", "origin": "EAS", "dest": "WES"}
# New York (UTC-5 in January) to Los Angeles (UTC-8).
EAST_TO_WEST = {"origin_airport_seq_id": "101", "dest_airport_seq_id": "201"}


def january_date(day: int, year: int = 2015) -> datetime.date:
    return datetime.date(year, 1, 1) + datetime.timedelta(day - 1)


def timestamp_at(time_of_day: str) -> datetime.datetime:
    return utc(f"2015-01-05 {time_of_day}")


def make_report_tables(*overrides: dict) -> dict:
    """Build one report per override, numbered from 1. Each defaults to a distinct flight on Monday 5 January."""
    defaults = {**FLIGHT, "fl_date": january_date(5), "reported_at": utc("2015-02-01")}
    return {
        "ontime_reports": [
            {**defaults, "report_id": n, "fl_num": str(n), **override}
            for n, override in enumerate(overrides, 1)
        ]
    }


def make_feed_tables(*overrides: dict) -> dict:
    """Build one feed message per override, numbered from 1. Each defaults to the arrival of a distinct flight."""
    defaults = {
        **FLIGHT,
        "fl_date": january_date(5),
        "event": "arrived",
        "notify_time": timestamp_at("12:00"),
        "received_at": timestamp_at("12:00"),
    }
    return {
        "event_feed": [
            {**defaults, "message_id": n, "fl_num": str(n), **override}
            for n, override in enumerate(overrides, 1)
        ]
    }


def rows(column_names: str, *values: tuple, **common_fields) -> list[dict]:
    return [
        {**common_fields, **dict(zip(column_names.split(), row, strict=True))}
        for row in values
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: all_queries()[query_name](
        spark, write_tables(tmp_path, **{**make_airport_tables(), **tables})
    )


def test_punctuality_uses_latest_report_and_counts_15_minutes_as_late(run):
    flights = rows(
        "fl_num arr_delay cancelled", ("a", 99, 1), ("a", 14, 0), ("b", 15, None)
    )
    february_flight = {"fl_date": january_date(32), "cancelled": 1, "diverted": 1}
    expected_months = [
        ("201501", 2, 0, 0, 2, 0.5, 14.5),
        ("201502", 1, 1, 1, 0, None, None),
    ]
    expected_total = ("ALL", 3, 1, 1, 2, 0.5, 14.5)
    assert_same_rows(
        run("punctuality_summary", **make_report_tables(*flights, february_flight)),
        [
            *(
                (*grain, *month)
                for grain in (("carrier_month", "Q1"), ("month", "ALL"))
                for month in expected_months
            ),
            ("carrier", "Q1", *expected_total),
            ("all", "ALL", *expected_total),
        ],
    )


def test_publication_cutoff_is_inclusive(run):
    winter_cutoff = utc("2015-02-08 22:30")
    summer_cutoff = utc("2015-03-08 21:30")
    after_cutoff = winter_cutoff + datetime.timedelta(microseconds=1)
    history = [
        ("a", 10, winter_cutoff),
        ("b", None, winter_cutoff),
        ("a", 20, after_cutoff),
        ("b", None, summer_cutoff),
    ]
    flights = rows("fl_num arr_delay reported_at", *history, ("c", 0, summer_cutoff))
    assert_same_rows(
        run("punctuality_as_published", **make_report_tables(*flights)),
        [
            (winter_cutoff, "201501", "Q1", 2, 1, 1.0, 10.0, 2, 0),
            (summer_cutoff, "201501", "Q1", 3, 2, 0.5, 10.0, 1, 1),
        ],
    )


def test_delay_percentiles_are_discrete_and_use_lower_median(run):
    flights = rows(
        "origin dep_delay",
        ("A", 0),
        ("A", 0),
        ("A", 2),
        ("A", 10),
        ("A", None),
        ("B", 7),
    )
    assert_same_rows(
        run("airport_delay_percentiles", **make_report_tables(*flights)),
        [
            ("A", 4, 0, 10, 10, 10, 3.0, math.sqrt(68 / 3)),
            ("B", 1, 7, 7, 7, 7, 7.0, None),
        ],
    )


def test_delay_causes_count_only_positive_minutes(run):
    flights = rows("carrier_delay weather_delay nas_delay", (10, 5, 0), (5, None, -3))
    assert_same_rows(
        run("delay_cause_shares", **make_report_tables(*flights)),
        [
            ("Q1", "201501", "carrier_delay", 2, 15, 0.75),
            ("Q1", "201501", "weather_delay", 1, 5, 0.25),
        ],
    )


def test_cancellation_codes_are_case_sensitive_and_require_cancelled_flag(run):
    flights = rows(
        "cancelled cancellation_code",
        (1, "A"),
        (1, "b"),
        (1, None),
        (0, "C"),
        (None, "D"),
    )
    assert_same_rows(
        run("cancellations_by_reason", **make_report_tables(*flights)),
        [("EAS", "201501", 5, 1, 0, 0, 0, 2, 0.6)],
    )


def test_delay_threshold_is_inclusive(run):
    flights = rows("dep_delay arr_delay", (10, 15), (10, 14), (-1, 30), (9, None))
    thresholds_df = run("delay_threshold_table", **make_report_tables(*flights))
    assert_same_rows(
        thresholds_df.filter("threshold IN (0, 10, 11)"),
        [
            (0, 1, 1, 1, 0, 0.5, 0.5),
            (10, 1, 1, 1, 0, 0.5, 0.5),
            (11, 0, 0, 2, 1, None, 0.0),
        ],
    )


def test_midnight_rolls_over_to_next_weekday(run):
    departures = [
        ("2400", 15, None),
        ("2359", 14, 8),
        ("2300", 16, None),
        ("745", 0, 1),
    ]
    flights = rows("crs_dep_time dep_delay taxi_out", *departures)
    assert_same_rows(
        run("delay_by_weekday_hour", **make_report_tables(*flights)),
        [("EAS", 2, 0, 1, 1.0, 15.0, None), ("EAS", 1, 23, 2, 0.5, 15.0, 8.0)],
    )


def test_rolling_means_use_7_and_28_day_windows(run):
    flights = rows(
        "fl_date dep_delay",
        (january_date(1), 10),
        (january_date(1), 20),
        (january_date(29), 3),
    )
    rolling_df = run("rolling_airport_delay", **make_report_tables(*flights))
    assert_same_rows(
        rolling_df.drop("origin"),
        [
            (january_date(1), 2, 2, 15.0, 2, 15.0),
            *((january_date(day), 0, 2, 15.0, 2, 15.0) for day in range(2, 8)),
            *((january_date(day), 0, 0, None, 2, 15.0) for day in range(8, 29)),
            (january_date(29), 1, 1, 3.0, 1, 3.0),
        ],
    )


def test_streaks_include_one_third_disrupted_days_and_break_on_date_gaps(run):
    delays = {1: [15, 14, None], 2: [20], 3: [15, 0, 0, 0], 4: [30], 6: [30]}
    flights = rows(
        "fl_date dep_delay",
        *((january_date(day), delay) for day in delays for delay in delays[day]),
    )
    assert_same_rows(
        run(
            "disruption_streaks",
            **make_report_tables(
                *flights, {"fl_date": january_date(7), "cancelled": 1}
            ),
        ),
        [
            ("EAS", january_date(1), january_date(2), 2, 4, 2),
            ("EAS", january_date(6), january_date(7), 2, 2, 2),
        ],
    )


def test_chronic_lateness_requires_majority_and_reports_earliest_worst_date(run):
    delays = {
        "chronic": [15, 40, 40, 14, None],
        "half": [20, 20, 20, 0, 0, 0],
        "rare": [99] * 4,
    }
    flights = [
        (fl_num, january_date(day), delay)
        for fl_num in delays
        for day, delay in enumerate(delays[fl_num], 1)
    ]
    assert_same_rows(
        run(
            "chronically_late_flights",
            **make_report_tables(*rows("fl_num fl_date arr_delay", *flights)),
        ),
        [("Q1", "chronic", "EAS", "WES", 5, 3, 40, january_date(2))],
    )


def test_market_pairs_and_tie_breaks_use_lexicographic_order(run):
    flights = rows(
        "origin_city_market_id dest_city_market_id unique_carrier cancelled",
        *[
            ("9", "10", "Q2", 0),
            ("10", "9", "Q1", None),
            ("2", "2", "Q3", 0),
            ("2", "2", "Q3", 0),
        ],
        *[("2", "2", "Q3", 1), (None, "2", "Q3", 0)],
    )
    assert_same_rows(
        run("top_market_pairs", **make_report_tables(*flights)),
        [
            ("201501", 1, "10", "9", 2, 2, "Q1", 0.5),
            ("201501", 2, "2", "2", 2, 1, "Q3", 1.0),
        ],
    )


def test_route_changes_compare_only_months_present_in_both_years(run):
    prior_date = january_date(5)
    current_date = january_date(9, 2016)
    flights = [
        (prior_date, "A"),
        (prior_date, "A"),
        (current_date, "A"),
        (prior_date, "B"),
        (current_date, "C"),
        (january_date(40, 2016), "D"),
    ]
    assert_same_rows(
        run(
            "route_changes_year_on_year",
            **make_report_tables(*rows("fl_date dest", *flights)),
        ).drop("unique_carrier", "origin"),
        [
            ("201601", "A", 1, 2, "continued", 0.5),
            ("201601", "B", 0, 1, "dropped", 0.0),
            ("201601", "C", 1, 0, "opened", None),
        ],
    )


def test_peak_hour_is_end_exclusive_and_picks_earliest_on_tie(run):
    flights = rows(
        "dep_time", ("0700",), ("0800",), ("0859",), ("0900",), **EAST_TO_WEST
    )
    assert_same_rows(
        run("airport_peak_hour", **make_report_tables(*flights)),
        [("EAS", "201501", 4, 2, timestamp_at("13:00"))],
    )


def test_simultaneous_landing_and_takeoff_do_not_overlap(run):
    intervals = [
        ("10:30", "11:30"),
        ("11:30", "13:00"),
        ("12:15", "12:16"),
        ("09:00", "09:00"),
    ]
    assert_same_rows(
        run(
            "airborne_by_hour",
            **make_feed_tables(
                *rows(
                    "wheels_off wheels_on",
                    *(
                        (timestamp_at(start), timestamp_at(end))
                        for start, end in intervals
                    ),
                )
            ),
        ),
        [
            ("Q1", timestamp_at("10:00"), 1, 1, 1800),
            ("Q1", timestamp_at("11:00"), 2, 1, 3600),
            ("Q1", timestamp_at("12:00"), 2, 2, 3660),
        ],
    )


def test_turnarounds_normalize_tail_numbers_and_time_zones(run):
    flights = rows(
        "tail_num origin dep_time arr_time",
        *[
            ("n1 ", "EAS", "0800", "1100"),
            ("N1", "WES", "1445", "1300"),
            ("N1", "EAS", "1550", "1800"),
        ],
        *[("", "EAS", "0100", "0200")] * 2,
        **EAST_TO_WEST,
    )
    assert_same_rows(
        run("aircraft_turnarounds", **make_report_tables(*flights)),
        [(1, 2, "N1", "WES", 45, True), (2, 3, "N1", "WES", -10, False)],
    )


def test_delay_chain_breaks_below_15_minutes(run):
    legs = [
        ("0600", *"AB", 0, 15),
        ("0800", *"BC", 15, 30),
        ("1000", *"CD", 25, 14),
        ("1200", *"DE", 60, 60),
    ]
    flights = rows("crs_dep_time origin dest dep_delay arr_delay", *legs, tail_num="N1")
    assert_same_rows(
        run("knock_on_delay_chains", **make_report_tables(*flights)),
        [(1, "N1", january_date(5), 15, 2, 40, 3)],
    )


def test_taxi_queue_includes_simultaneous_departures_and_excludes_airborne_flights(run):
    intervals = [
        ("10:00", "10:10"),
        ("10:00", "10:20"),
        ("10:10", "10:30"),
        ("10:05", "10:05"),
    ]
    queues_df = run(
        "taxi_queue_lengths",
        **make_feed_tables(
            *rows(
                "dep_time wheels_off",
                *((timestamp_at(start), timestamp_at(end)) for start, end in intervals),
            )
        ),
    )
    assert_same_rows(
        queues_df.select("message_id", "queue_length"), [(1, 1), (2, 1), (3, 1)]
    )


def test_connections_use_45_to_120_minute_layovers_and_are_missed_below_30(run):
    time_columns = "crs_dep_time dep_time crs_arr_time arr_time"
    inbound = rows(
        time_columns,
        (
            timestamp_at("08:00"),
            timestamp_at("08:00"),
            timestamp_at("10:00"),
            timestamp_at("10:20"),
        ),
    )
    departures = [
        ("10:44", "10:44"),
        ("10:45", "10:49"),
        ("10:46", "10:50"),
        ("12:00", "12:00"),
        ("12:01", "10:00"),
    ]
    outbound = rows(
        time_columns,
        *(
            (
                timestamp_at(scheduled),
                timestamp_at(actual),
                timestamp_at("20:00"),
                timestamp_at("20:00"),
            )
            for scheduled, actual in departures
        ),
        origin="WES",
        dest="FAR",
    )
    assert_same_rows(
        run("missed_connections", **make_feed_tables(*inbound, *outbound)),
        [("WES", "Q1", january_date(5), 3, 1, 1 / 3)],
    )


def test_departure_conditions_look_back_one_hour_excluding_current_timestamp(run):
    departures = rows(
        "received_at dep_delay",
        (timestamp_at("09:00"), 6.0),
        (timestamp_at("10:00"), 50.0),
        event="departed",
    )
    arrival_values = [
        (timestamp_at("09:30"), 1.0),
        (timestamp_at("09:30"), 2.0),
        (timestamp_at("09:40"), None),
        (timestamp_at("10:00"), 3.0),
    ]
    arrivals = rows("received_at arr_delay", *arrival_values)
    assert_same_rows(
        run("conditions_at_departure", **make_feed_tables(*departures, *arrivals)).drop(
            "origin", "dest"
        ),
        [(1, 0, None, None, None), (2, 1, 6.0, 4, 2.0)],
    )


def test_fewest_legs_breaks_ties_by_first_stop(run):
    routes = rows(
        "origin dest cancelled",
        ("A", "C", 0),
        ("A", "B", None),
        ("B", "D", 0),
        ("C", "D", 0),
        ("A", "D", 1),
    )
    assert_same_rows(
        run("fewest_legs", **make_report_tables(*routes))
        .filter("origin = 'A'")
        .select("dest", "legs", "first_stop"),
        [("B", 1, "B"), ("C", 1, "C"), ("D", 2, "B")],
    )


def test_shortest_routes_use_most_frequently_reported_distance(run):
    routes = [
        ("A", "B", 9),
        ("A", "B", 9),
        ("A", "B", 1),
        ("B", "C", 4),
        ("B", "C", 2),
        ("A", "C", 12),
        ("C", "A", 0),
    ]
    assert_same_rows(
        run(
            "shortest_route_miles",
            **make_report_tables(*rows("origin dest distance", *routes)),
        ),
        [("A", "B", 9, 1), ("B", "C", 2, 1), ("A", "C", 11, 2)],
    )


def test_network_components_exclude_cancelled_flights(run):
    routes = rows(
        "origin dest cancelled",
        ("B", "A", 0),
        ("B", "C", 1),
        ("C", "D", None),
        ("E", "D", 0),
    )
    assert_same_rows(
        run("carrier_network_components", **make_report_tables(*routes)).drop(
            "unique_carrier", "ym"
        ),
        [("A", "A", 2), ("B", "A", 2), ("C", "C", 3), ("D", "C", 3), ("E", "C", 3)],
    )


def test_approximate_summaries_do_not_deduplicate_corrections(run):
    tables = make_report_tables(
        *rows(
            "arr_delay dest",
            (14, "A"),
            (15, "A"),
            (15, "B"),
            (90, "B"),
            (None, "C"),
            fl_num="same",
        )
    )
    assert_same_rows(
        run("approx_delay_quantiles", **tables),
        [("Q1", ym, 4, 15, 90, 90) for ym in ("201501", "ALL")],
    )
    assert_same_rows(
        run("approx_frequent_routes", **tables),
        [("EAS", "A", 1, 3), ("EAS", "B", 2, 3)],
    )


def test_airport_version_end_date_is_inclusive(run):
    validity_periods = {"11": ("2015-01-02", "2015-01-04"), "12": ("2015-01-05", "")}
    lines = [
        make_airport_line(
            seq_id, "1", "1", airport_id="1", start_date=start, thru_date=thru
        )
        for seq_id, (start, thru) in validity_periods.items()
    ]
    dates = [(january_date(day),) for day in (1, 2, 4, 5, 9)]
    flights = rows("fl_date", *dates, origin_airport_id="1", origin_airport_seq_id="11")
    assert_same_rows(
        run(
            "airport_version_audit",
            airport_lines=list(enumerate(lines)),
            **make_report_tables(*flights),
        ),
        [
            ("1", "11", "none", 1, january_date(1), january_date(1)),
            ("1", "11", "12", 2, january_date(5), january_date(9)),
        ],
    )


def test_airport_file_audit_checks_locations_and_validity_periods(run):
    versions = {
        "101": ("5", "25", "-0500", "2015-01-01", "2015-01-10"),
        "102": ("5", "25", "-0400", "2015-01-11", "2015-01-20"),
        "103": ("5", "65", "+0530", "2015-01-22", ""),
        "104": ("50", "25", "+0000", "2016-01-01", "2016-01-01"),
        "105": ("95", "25", "-0500", "2015-01-02", "2015-01-01"),
    }
    lines = [
        make_airport_line(
            seq_id,
            lat,
            lon,
            airport_id="1",
            utc_variation=offset,
            start_date=start,
            thru_date=thru,
        )
        for seq_id, (lat, lon, offset, start, thru) in versions.items()
    ]
    flights = [
        make_flight_line(origin_airport_seq_id=seq_id, dest_airport_seq_id="102")
        for seq_id in ("102", "103", "0104")
    ]
    findings_df = run(
        "airport_file_audit",
        airport_lines=list(enumerate(lines)),
        flight_lines=number_lines(flights),
    )
    assert_same_rows(
        findings_df.drop("airport_id"),
        [(102, "offset", 3), (103, "gap", 1), (104, "no_zone", 0), (104, "overlap", 0)]
        + [(105, "coordinates", 0), (105, "dates", 0)],
    )


def test_distance_audit_flags_errors_over_10_miles_and_handles_antimeridian(run):
    lines = [
        make_airport_line("1", "0", "179.5"),
        make_airport_line("2", "0", "-179.5"),
    ]
    flights = rows(
        "dest_airport_seq_id distance",
        ("2", 79),
        ("2", 80),
        ("1", 10),
        ("3", 5),
        origin_airport_seq_id="1",
    )
    miles_per_degree = 3958.8 * math.pi / 180
    assert_same_rows(
        run(
            "route_distance_audit",
            airport_lines=list(enumerate(lines)),
            **make_report_tables(*flights),
        ),
        [
            ("1", "2", 79, 1, miles_per_degree, False),
            ("1", "2", 80, 1, miles_per_degree, True),
            ("1", "1", 10, 1, 0.0, False),
        ],
    )


def test_time_zone_errors_ignore_whole_day_offsets(run):
    schedules = [
        ("0800", "1100", 360),
        ("2300", "0200", 360),
        ("0800", "1100", 300),
        ("0800", "2300", 360),
    ]
    flights = rows(
        "crs_dep_time crs_arr_time crs_elapsed_time", *schedules, **EAST_TO_WEST
    )
    errors_df = run("zone_consistency_audit", **make_report_tables(*flights))
    assert_same_rows(
        errors_df.select("error_minutes", "report_count"), [(0, 2), (60, 1), (-720, 1)]
    )


def test_deduplication_keeps_last_line_of_last_file(run):
    old_line = make_flight_line()
    new_line = make_flight_line(arr_delay="9.00")
    deduplicated_df = run(
        "dedupe_landed_flights",
        flight_lines=number_lines([old_line, old_line, old_line], "a.csv")
        + number_lines([old_line, new_line], "b.csv"),
    )
    assert_same_rows(
        deduplicated_df,
        [(january_date(5), "Q1", "70", "EAS", "b.csv", 2, new_line, 5, 2)],
    )


def test_reconciliation_uses_null_safe_numeric_comparison(run):
    delays = {"1": "5.00", "2": "n/a", "3": "", "9": "0"}
    landed_lines = number_lines(
        make_flight_line(fl_num=fl_num, arr_delay=delay)
        for fl_num, delay in delays.items()
    )
    source_tables = make_report_tables(
        *rows("arr_delay", (5,), (None,), (0,), (1,), (1,))
    )
    assert_same_rows(
        run("reconcile_source_landing", flight_lines=landed_lines, **source_tables),
        [("201501", "Q1", 2, 1, 3, 1)],
    )


def test_field_profile_orders_lexicographically_and_treats_space_as_non_empty(run):
    lines = number_lines(
        [
            HEADER,
            *(make_flight_line(fl_num=fl_num) for fl_num in ("9", "10", "10", " ", "")),
        ],
        "notes.csv",
    )
    assert_same_rows(
        run("landed_field_profile", flight_lines=lines).filter(
            "field_name IN ('fl_num', 'cancellation_code')"
        ),
        [
            ("none", "fl_num", 5, 1, 3, " ", "9", 2),
            ("none", "cancellation_code", 5, 5, 0, None, None, None),
        ],
    )


def test_wall_clock_differs_only_after_dst_transition(run):
    local_times = dict(
        crs_dep_time="0159",
        dep_time="0230",
        wheels_off="0300",
        wheels_on="",
        crs_arr_time="",
        arr_time="",
    )
    differences_df = run(
        "wall_clock_differences",
        flight_lines=number_lines(
            [make_flight_line(fl_date="2015-03-08", **local_times)]
        ),
    )
    assert_same_rows(
        differences_df.drop("file_path", "line_no"),
        [
            (
                "wheels_off",
                "America/New_York",
                utc("2015-03-08 08:00"),
                utc("2015-03-08 07:00"),
            )
        ],
    )


def test_corrected_times_are_validated_against_reported_durations(run):
    line = make_flight_line(dep_delay="1435.00", taxi_out="72.00", taxi_in="7.00")
    assert_same_rows(
        run("corrected_time_audit", flight_lines=number_lines([line])).select(
            "measure", "finding"
        ),
        [
            ("dep_delay", "wrong_day"),
            ("taxi_out", "wrong_hour"),
            ("taxi_in", "other"),
            ("arr_delay", "agrees"),
        ],
    )


def test_feed_lag_rounds_down_and_deduplicates_redeliveries(run):
    messages = rows(
        "message_id received_at",
        (1, timestamp_at("11:59:59")),
        (2, timestamp_at("12:10:59")),
        (2, timestamp_at("12:10:59")),
    )
    assert_same_rows(
        run("feed_lag_profile", **make_feed_tables(*messages)),
        [(january_date(5), "arrived", 2, -1, 10, 10, 10)],
    )


def test_feed_completeness_distinguishes_republication_from_redelivery_by_message_id(
    run,
):
    departures = rows(
        "message_id fl_num", (1, "a"), (3, "b"), (3, "b"), event="departed"
    )
    arrivals = rows("message_id fl_num", (2, "a"), (4, "c"), (5, "c"))
    assert_same_rows(
        run("feed_completeness", **make_feed_tables(*departures, *arrivals)),
        [(january_date(5), "Q1", 1, 1, 1, 1)],
    )
