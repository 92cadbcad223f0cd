"""Table-driven tests for column expressions."""

import datetime
import math
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col

from flightloom.functions import clocks, geo, instants, months, text
from flightloom.layout import HEADER
from tests.builders import make_flight_line, create_df, utc
from tests.compare import collect_rows


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, input_types: str, cases: dict) -> None:
        schema = ", ".join(
            f"c{n} {data_type}" for n, data_type in enumerate(input_types.split())
        )
        inputs = create_df(
            spark,
            schema,
            [case if isinstance(case, tuple) else (case,) for case in cases],
        )
        outputs = collect_rows(inputs.select(column_fn(*map(col, inputs.columns))))
        assert {case: value for case, (value,) in zip(cases, outputs)} == cases

    return assert_cases


def test_clean_line_strips_trailing_whitespace_and_commas_before_removing_quotes(check):
    cases = {
        '"a",1,,, ': "a,1",
        'a,"",': "a,",
        '"x, y",1,': "x, y,1",
        "a, ,": "a, ",
        " a,\t\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}": " a",
        "a\N{ZERO WIDTH SPACE}": "a\N{ZERO WIDTH SPACE}",
        ",, ": "",
        "": "",
    }
    check(text.clean_line, "string", cases)


def test_light_cleaning_removes_one_trailing_comma(check):
    check(
        text.clean_line_lightly,
        "string",
        {"a,1,,": "a,1,", '"é",': "é", "a, ": "a, ", ',"': ",", ",": "", "": ""},
    )


def test_is_flight_row_checks_field_count_and_excludes_header(check):
    line = make_flight_line()
    cases = {
        line: True,
        "," * 26: True,
        HEADER: False,
        HEADER.lower(): True,
        f"{line},": False,
        "": False,
    }
    check(text.is_flight_row, "string", cases)


def test_header_match_ignores_only_surrounding_whitespace(check):
    cases = {
        HEADER: True,
        f"\t{HEADER} ": True,
        f"{HEADER},": False,
        f"\N{BYTE ORDER MARK}{HEADER}": False,
    }
    check(text.is_exact_header, "string", cases)


def test_parsers_accept_only_strict_formats(check):
    invalid_numbers = dict.fromkeys(
        ["", "NaN", "1e2", " 7", "7\n", "+1", "1.", ".5", "\N{MINUS SIGN}3", "٣"]
    )
    check(text.parse_number, "string", {"-3.00": -3.0, "007": 7.0, **invalid_numbers})
    check(
        text.parse_id,
        "string",
        {
            "007": 7,
            "9" * 18: int("9" * 18),
            "9" * 19: None,
            "-1": None,
            **invalid_numbers,
        },
    )
    invalid_dates = dict.fromkeys(
        ["2015-02-29", "2015-2-03", "2015-02-03 ", "2015-02-03T00", "0000-01-01"]
    )
    check(
        text.parse_date,
        "string",
        {"2016-02-29": datetime.date(2016, 2, 29), **invalid_dates},
    )


def test_join_fields_writes_nulls_as_empty_fields(check):
    check(
        text.join_fields,
        "string string string",
        {("a", None, "c"): "a,,c", (None, None, None): ",,"},
    )


def test_path_month_requires_year_month_prefix_in_file_stem(check):
    cases = {
        "raw/20153-000007.csv": "201503",
        "in/2016-03-15/201510.zip": "201510",
        "201512x.csv.tmp": "201512",
        **dict.fromkeys(
            [
                "201613-1.csv",
                "201500.csv",
                "2015.csv",
                "2015011.csv",
                "fix-201503.csv",
                "201503/a.csv",
            ]
        ),
    }
    check(months.path_month, "string", cases)


def test_months_later_handles_year_rollover(check):
    check(months.months_later, "string", {"201501": "201502", "201512": "201601"})


def test_clock_times_are_elapsed_time_from_local_midnight(check):
    def to_timestamp(date, hhmm, zone):
        return clocks.add_clock_to_midnight(
            clocks.local_midnight(date.cast("date"), zone), hhmm
        )

    cases = {
        ("2015-01-01", "2400", "America/New_York"): utc("2015-01-02 05:00"),
        ("2015-01-01", "0900", "Asia/Kolkata"): utc("2015-01-01 03:30"),
        ("2015-01-01", "9999", "UTC"): utc("2015-01-05 04:39"),
        ("2015-03-08", "1200", "America/New_York"): utc("2015-03-08 17:00"),
        ("2015-11-01", "1200", "America/New_York"): utc("2015-11-01 16:00"),
        ("2015-10-18", "1200", "America/Sao_Paulo"): utc("2015-10-18 15:00"),
        ("2015-11-01", "1200", "America/Havana"): utc("2015-11-01 17:00"),
        ("2015-01-01", "", "UTC"): None,
        ("2015-01-01", "1200", None): None,
    }
    check(to_timestamp, "string string string", cases)


def test_nonexistent_and_ambiguous_local_times_resolve_to_standard_time(check):
    cases = {}
    for zone in (
        "America/New_York",
        "America/Havana",
        "America/Sao_Paulo",
        "Australia/Lord_Howe",
        "Pacific/Auckland",
    ):
        for half_hours in range(365 * 48):
            wall_time = utc("2015-01-01") + datetime.timedelta(minutes=30 * half_hours)
            if wall_time.weekday() >= 5:
                utc_candidates = (
                    wall_time.replace(tzinfo=ZoneInfo(zone), fold=fold).astimezone(
                        datetime.UTC
                    )
                    for fold in (0, 1)
                )
                cases[wall_time, zone] = max(utc_candidates)
    check(clocks.wall_to_utc, "timestamp string", cases)


def test_clock_validation_rejects_embedded_comma(check):
    cases = {
        ("1200", None): True,
        ("", "2400"): True,
        ("1200,1300", ""): False,
        ("745", "1200"): False,
    }
    check(clocks.all_clocks_or_missing, "string string", cases)


def test_overnight_rollover_adds_at_most_one_day(check):
    noon = utc("2015-03-07 12:00")
    cases = {
        (utc("2015-03-07 11:59"), noon): utc("2015-03-08 11:59"),
        (utc("2015-03-06 06:00"), noon): utc("2015-03-07 06:00"),
        (noon, noon): noon,
        (noon, None): noon,
        (None, noon): None,
    }
    check(clocks.roll_overnight, "timestamp timestamp", cases)


def test_utc_conversions_ignore_dst_in_session_time_zone(check):
    timestamp_strings = [
        "2015-03-08 02:30:00",
        "2015-11-01 08:30:00",
        "2015-11-01 09:30:00",
        "1969-12-31 23:59:59",
    ]
    check(instants.format_utc, "timestamp", {utc(ts): ts for ts in timestamp_strings})
    check(
        instants.parse_utc,
        "string",
        {"soon": None, **{ts: utc(ts) for ts in timestamp_strings}},
    )
    check(
        instants.utc_date,
        "timestamp",
        {utc(ts): utc(ts).date() for ts in timestamp_strings},
    )


def test_great_circle_distance_handles_antimeridian(check):
    miles_per_degree = math.radians(geo.EARTH_RADIUS_MILES)
    cases = {
        (0.0, 179.5, 0.0, -179.5): pytest.approx(miles_per_degree),
        (30.0, 10.0, -30.0, -170.0): pytest.approx(180 * miles_per_degree),
        (12.3, 45.6, 12.3, 45.6): 0.0,
    }
    check(geo.great_circle_miles, "double double double double", cases)
