"""Audits and corrections for the rules that convert local clock times to UTC timestamps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    nvl2,
    pmod,
    struct,
    try_multiply,
    unix_micros,
    when,
)

from flightloom.functions.clocks import (
    add_clock_to_midnight,
    is_clock,
    wall_clock_timestamp,
    wall_to_utc,
)
from flightloom.functions.instants import (
    DAY,
    MINUTE,
    elapsed_micros,
    try_shift,
    whole_units,
)
from flightloom.functions.months import month_of
from flightloom.functions.text import evaluate_once, parse_number
from flightloom.layout import CLOCKS
from flightloom.operators.airports import join_airports
from flightloom.operators.flights import (
    get_airport_prefix,
    clocks_to_utc,
    with_midnights,
)

MINUTES_PER_DAY = DAY // MINUTE

# Maps each reported duration (in minutes) to its start and end time columns.
REPORTED_DURATIONS = {
    "dep_delay": ("crs_dep_time", "dep_time"),
    "taxi_out": ("dep_time", "wheels_off"),
    "taxi_in": ("wheels_on", "arr_time"),
    "arr_delay": ("crs_arr_time", "arr_time"),
}


def count_duration_errors(flights: DataFrame) -> DataFrame:
    """Count corrected flights by month, measure and whether their timestamps match the reported duration.

    Reported durations do not depend on time zones, so they are an independent check. ``wrong_day`` points
    to the overnight rollover rule, and ``wrong_hour`` to a DST transition.
    """
    errors = {
        name: elapsed_micros(col(start_col), col(end_col)) / MINUTE
        - parse_number(col(name))
        for name, (start_col, end_col) in REPORTED_DURATIONS.items()
    }
    error = col("error")
    finding = (
        when(error == 0, "agrees")
        .when(error % MINUTES_PER_DAY == 0, "wrong_day")
        .when(error % 60 == 0, "wrong_hour")
        .otherwise("other")
    )
    return (
        flights.withColumns({"ym": month_of(col("fl_date").try_cast("date")), **errors})
        .unpivot("ym", list(errors), "measure", "error")
        .filter(error.isNotNull())
        .groupBy("ym", "measure", finding.alias("finding"))
        .agg(count("*").alias("flights"))
    )


def find_dst_errors(flights: DataFrame) -> DataFrame:
    """Find local times in ``flights`` for which the midnight and wall-clock rules give different timestamps."""
    clock_structs = [
        struct(
            lit(name).alias("clock_name"),
            col(name).alias("clock"),
            col(f"{get_airport_prefix(name)}_airport_tz").alias("tz"),
            col(f"{get_airport_prefix(name)}_midnight").alias("midnight"),
        )
        for name in CLOCKS
    ]
    clock = col("clock")
    return (
        with_midnights(flights)
        .select(
            "file_path",
            "line_no",
            col("fl_date").try_cast("date"),
            inline(array(*clock_structs)),
        )
        .select(
            "file_path",
            "line_no",
            "clock_name",
            "tz",
            add_clock_to_midnight(col("midnight"), clock).alias("midnight_time"),
            wall_to_utc(wall_clock_timestamp(col("fl_date"), clock), col("tz")).alias(
                "wall_time"
            ),
        )
        .filter(~col("midnight_time").eqNullSafe(col("wall_time")))
    )


def repair_day_offsets(flights: DataFrame) -> DataFrame:
    """Shift corrected flight timestamps by whole days to match the schedule and reported delay.

    The overnight rollover rule only adds a day, and only relative to the actual departure. This misdates
    departures delayed past midnight, cancelled overnight flights and date line crossings. Delays are not
    capped. If one overflows the timestamp range, the departure and arrival become null.
    """
    scheduled = col("crs_dep_time")
    actual = col("dep_time")
    offset_minutes = elapsed_micros(actual, scheduled) / MINUTE + coalesce(
        parse_number(col("dep_delay")), lit(0)
    )
    offset_days = floor((offset_minutes + MINUTES_PER_DAY / 2) / MINUTES_PER_DAY)
    flights = flights.withColumn(
        "departure",
        evaluate_once(try_shift(actual, try_multiply(offset_days, lit(DAY)))),
    )
    repaired_departure = col("departure")
    repaired_times = {
        "dep_time": repaired_departure,
        "crs_arr_time": _first_on_or_after(col("crs_arr_time"), scheduled),
        "arr_time": _first_on_or_after(
            col("arr_time"), nvl2(actual, repaired_departure, scheduled)
        ),
    }
    return flights.filter(scheduled.isNotNull()).select(
        "file_path",
        "line_no",
        "crs_dep_time",
        *(time.alias(name) for name, time in repaired_times.items()),
        (array(*repaired_times.values()) != array(*repaired_times)).alias("moved"),
    )


def _first_on_or_after(instant: Column, anchor: Column) -> Column:
    return try_shift(
        anchor, pmod(unix_micros(instant) - unix_micros(anchor) % DAY, lit(DAY))
    )


def compute_time_zone_errors(reports: DataFrame, airports: DataFrame) -> DataFrame:
    """Compare scheduled durations computed in UTC with the publisher's durations, per time zone pair.

    A consistent whole-hour error means that one airport was assigned the wrong time zone. Errors are
    computed modulo 24 hours, so overnight flights are not flagged.
    """
    valid_reports = reports.filter(
        col("crs_elapsed_time").isNotNull()
        & is_clock(col("crs_dep_time"))
        & is_clock(col("crs_arr_time"))
    )
    duration = whole_units(
        elapsed_micros(col("crs_dep_time"), col("crs_arr_time")), MINUTE
    )
    half_day = MINUTES_PER_DAY // 2
    error = (
        pmod(duration - col("crs_elapsed_time") + half_day, lit(MINUTES_PER_DAY))
        - half_day
    )
    return (
        clocks_to_utc(join_airports(valid_reports, airports, "inner"))
        .groupBy(
            col("dep_airport_tz").alias("origin_tz"),
            col("arr_airport_tz").alias("dest_tz"),
            error.cast("int").alias("error_minutes"),
        )
        .agg(
            count("*").alias("report_count"),
            F.min("fl_date").alias("first_date"),
            F.max("fl_date").alias("last_date"),
        )
    )
