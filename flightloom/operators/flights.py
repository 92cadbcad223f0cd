"""Parse and validate flight lines, and convert their local times to UTC timestamps.

All transformations except the airport lookup are row-wise, so flights are never shuffled
and the same functions work on streaming DataFrames.
"""

import datetime
from collections.abc import Iterable, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    format_string,
    inline,
    raise_error,
    size,
    struct,
    when,
)

from flightloom.functions import clocks, text
from flightloom.functions.months import month_of
from flightloom.layout import (
    AIRPORT_VERSION_FIELDS,
    CLOCKS,
    CLOCKS_AFTER_DEPARTURE,
    CORRECTED_FIELDS,
    FLIGHT_FIELDS,
    NUMBER_FIELDS,
    ORIGIN_CLOCKS,
)
from flightloom.operators.airports import join_airports

ClockRule = Literal["midnight", "wall"]

# Column name prefixes for the origin and destination airports.
AIRPORT_PREFIXES = ("dep", "arr")

# The fields used to validate a line. The rest stay in the fields array until they are needed.
VALIDATED_FIELDS = ("fl_date", *AIRPORT_VERSION_FIELDS, *CLOCKS)

# Headers and lines with the wrong field count are not flight records, so strict mode does not fail on them.
FATAL_IN_STRICT_MODE = ("date", "clock", "airport")


def select_flights_for_month(reports: DataFrame, year: int, month: int) -> DataFrame:
    """Select the 27 flight columns for one month, filtering on a date range to allow predicate pushdown."""
    month_start = datetime.date(year, month, 1)
    next_month_start = datetime.date(year + month // 12, month % 12 + 1, 1)
    flight_date = col("fl_date")
    return reports.filter(
        (flight_date >= month_start) & (flight_date < next_month_start)
    ).select(*FLIGHT_FIELDS)


def with_fields(
    lines: DataFrame,
    field_names: Sequence[str] = FLIGHT_FIELDS,
    keep_empty: bool = False,
) -> DataFrame:
    """Add the given fields of ``line_text`` as string columns. Empty values become null unless ``keep_empty``."""
    parsed = _extract_fields(_with_fields_array(lines), field_names).drop("fields")
    return parsed if keep_empty else empties_to_null(parsed, field_names)


def empties_to_null(flights: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace empty strings with null in the given columns."""
    return flights.withColumns({name: expr(f"nullif({name}, '')") for name in columns})


def _with_fields_array(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", text.split_fields(col("line_text")))


def _extract_fields(df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Extract elements of a raw or corrected flight's ``fields`` array into columns.

    This uses a single-row generator instead of a projection for two reasons. It blocks predicate
    pushdown, which would split the line again for each filter. It also makes Spark's codegen start
    a new method, which keeps the code for these wide rows under the JVM's compilation size limit.
    """
    fields_sql = ", ".join(
        f"get(fields, {CORRECTED_FIELDS.index(name)}) AS {name}" for name in field_names
    )
    return df.selectExpr("*", f"inline(array(struct({fields_sql})))")


def cast_flight_columns(flights: DataFrame) -> DataFrame:
    """Cast the date, airport version and numeric columns. Malformed values become null."""
    return flights.withColumns(
        {
            "fl_date": text.parse_date(col("fl_date")),
            **{name: text.parse_id(col(name)) for name in AIRPORT_VERSION_FIELDS},
            **{name: text.parse_number(col(name)) for name in NUMBER_FIELDS},
        }
    )


def parse_typed_flights(lines: DataFrame) -> DataFrame:
    """Parse dated flight lines into typed columns, with the flight month as ``ym``. Times remain local."""
    flights = cast_flight_columns(
        with_fields(lines.filter(text.is_dated_flight_row(col("line_text"))))
    )
    return flights.select(
        "file_path", "line_no", month_of(col("fl_date")).alias("ym"), *FLIGHT_FIELDS
    )


def validate_lines(
    lines: DataFrame, airports: DataFrame, strict: bool = False
) -> DataFrame:
    """Add date, time and airport columns to each line, plus a rejection ``reason`` that is null if it is valid.

    The reason is the first match among ``header``, ``width`` (not 27 fields), ``date``,
    ``clock`` (neither empty nor four digits) and ``airport`` (not in the ``airports`` lookup).
    With ``strict``, the last three fail the job instead.
    """
    line = col("line_text")
    reason = (
        when(text.looks_like_header(line), "header")
        .when(size("fields") != len(FLIGHT_FIELDS), "width")
        .when(text.parse_date(col("fl_date")).isNull(), "date")
        .when(~clocks.all_clocks_or_missing(*CLOCKS), "clock")
        .when(
            col("dep_airport_tz").isNull() | col("arr_airport_tz").isNull(), "airport"
        )
    )
    if strict:
        error = raise_error(
            format_string("unusable %s in flight line: %s", reason, line)
        )
        reason = when(reason.isin(*FATAL_IN_STRICT_MODE), error).otherwise(reason)
    flights = empties_to_null(
        _extract_fields(_with_fields_array(lines), VALIDATED_FIELDS), CLOCKS
    )
    return join_airports(flights, airports).withColumn("reason", reason)


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their file path, line number and rejection reason."""
    return validated_lines.filter(col("reason").isNotNull()).select(
        "file_path", "line_no", "reason", "line_text"
    )


def get_valid_flights(validated_lines: DataFrame) -> DataFrame:
    """Return the rows that passed validation, the complement of :func:`rejected_lines`."""
    return validated_lines.filter(col("reason").isNull()).drop("reason", "line_text")


def get_airport_prefix(time_col: str) -> str:
    """Return the prefix (``dep`` or ``arr``) of the airport whose time zone applies to ``time_col``."""
    return "dep" if time_col in ORIGIN_CLOCKS else "arr"


def with_midnights(flights: DataFrame) -> DataFrame:
    """Add ``dep_midnight`` and ``arr_midnight``, the start of the flight date in each airport's time zone.

    Time zone lookups dominate the per-row cost. A single-row generator ensures they run once per
    airport instead of being re-evaluated for every filter on a time column.
    """
    flight_date = col("fl_date").try_cast("date")
    midnights = (
        clocks.local_midnight(flight_date, col(f"{prefix}_airport_tz")).alias(
            f"{prefix}_midnight"
        )
        for prefix in AIRPORT_PREFIXES
    )
    return flights.select("*", inline(array(struct(*midnights))))


def clocks_to_utc(flights: DataFrame, rule: ClockRule = "midnight") -> DataFrame:
    """Convert the six local times on the flight date to UTC timestamps. Airports must already be joined.

    The ``midnight`` rule adds each time to local midnight as a duration, which is off by an hour
    after a daylight saving transition on that day. The ``wall`` rule treats it as wall-clock time.
    """
    if rule == "midnight":
        timestamps = {
            name: clocks.add_clock_to_midnight(
                col(f"{get_airport_prefix(name)}_midnight"), col(name)
            )
            for name in CLOCKS
        }
    elif rule == "wall":
        flight_date = col("fl_date").try_cast("date")
        timestamps = {
            name: clocks.wall_to_utc(
                clocks.wall_clock_timestamp(flight_date, col(name)),
                col(f"{get_airport_prefix(name)}_airport_tz"),
            )
            for name in CLOCKS
        }
    else:
        raise ValueError(f"the clock rule must be 'midnight' or 'wall', not {rule!r}")
    return with_midnights(flights).withColumns(timestamps)


def roll_overnight_times(flights: DataFrame) -> DataFrame:
    """Roll post-departure times over to the next day if they are earlier than the departure time."""
    departure = col("dep_time")
    return flights.withColumns(
        {
            name: clocks.roll_overnight(col(name), departure)
            for name in CLOCKS_AFTER_DEPARTURE
        }
    )


def build_corrected_flights(
    validated_lines: DataFrame, rule: ClockRule = "midnight"
) -> DataFrame:
    """Return the valid flights with times converted to UTC and overnight rollover applied."""
    return _apply_time_corrections(get_valid_flights(validated_lines), rule)


def correct_flights_keeping_rejects(
    validated_lines: DataFrame, rule: ClockRule = "midnight"
) -> DataFrame:
    """Like :func:`build_corrected_flights`, but also keep rejected lines and their ``reason``, in a single pass."""
    date_if_valid = when(col("reason").isNull(), col("fl_date"))
    return _apply_time_corrections(
        validated_lines.withColumn("fl_date", date_if_valid), rule
    )


def _apply_time_corrections(flights: DataFrame, rule: ClockRule) -> DataFrame:
    corrected = roll_overnight_times(clocks_to_utc(flights, rule))
    remaining_fields = [name for name in FLIGHT_FIELDS if name not in VALIDATED_FIELDS]
    return empties_to_null(
        _extract_fields(corrected, remaining_fields), remaining_fields
    ).drop("fields")
