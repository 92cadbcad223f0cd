"""Convert flights into ``departed`` and ``arrived`` events containing only the data known at event time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when

from flightloom.functions.clocks import all_clocks_or_missing
from flightloom.functions.instants import (
    SECOND,
    elapsed_micros,
    format_utc,
    parse_utc,
    utc_midnight,
)
from flightloom.functions.text import join_fields
from flightloom.layout import (
    ARRIVED,
    CLOCKS,
    CORRECTED_FIELDS,
    DEPARTED,
    FLIGHT_FIELDS,
    UNKNOWN_AT_DEPARTURE,
)
from flightloom.operators.airports import join_airports
from flightloom.operators.flights import (
    AIRPORT_PREFIXES,
    clocks_to_utc,
    empties_to_null,
    roll_overnight_times,
    with_fields,
    with_midnights,
    cast_flight_columns,
)
from flightloom.operators.latest import get_latest_reports

# The column that provides the event time for each event type.
EVENT_CLOCKS = {DEPARTED: "dep_time", ARRIVED: "arr_time"}


def by_event(departure_col: str, arrival_col: str) -> Column:
    """Select ``departure_col`` for departure events and ``arrival_col`` for arrival events."""
    return when(col("event") == DEPARTED, col(departure_col)).otherwise(
        col(arrival_col)
    )


def expand_events(flights: DataFrame) -> DataFrame:
    """Explode each flight into one event per non-null departure or arrival time, in a single pass.

    The cancelled flag is ignored: a flight cancelled after leaving the gate still has a departure event.
    """
    return (
        flights.withColumn("event", explode(lit(list(EVENT_CLOCKS))))
        .withColumn("notify_time", by_event(*EVENT_CLOCKS.values()))
        .filter(col("notify_time").isNotNull())
        .transform(mask_future)
    )


def mask_future(events: DataFrame) -> DataFrame:
    """Null out the fields of departure events that are not yet known at departure."""
    is_known = col("event") != DEPARTED
    return events.withColumns(
        {name: when(is_known, col(name)) for name in UNKNOWN_AT_DEPARTURE}
    )


def format_flight_line(flights: DataFrame) -> Column:
    """Serialize a corrected flight as an unquoted line of 33 fields, with times in UTC."""
    return join_fields(*_format_fields(flights).values())


def parse_flight_text(lines: DataFrame) -> DataFrame:
    """Parse lines written by :func:`format_flight_line` into string columns, ready to expand into events."""
    flights = with_fields(lines, CORRECTED_FIELDS, keep_empty=True).drop("line_text")
    return empties_to_null(flights, EVENT_CLOCKS.values())


def build_events_with_lines(flights: DataFrame) -> DataFrame:
    """Apply :func:`expand_events` and add ``event_data``: the point-in-time flight line, event type and event time."""
    return _expand_with_lines(_with_event_lines(flights))


def build_typed_events(flights: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the 36 event table columns from corrected flights, preceded by any ``keep`` columns.

    Time zone names are replaced by their offsets at local midnight, in seconds east of UTC. Fields are
    formatted and cast before the explode, so the work runs once per flight rather than once per event.
    The output of :func:`parse_flight_text` is also accepted as input.
    """
    airport_cols = {}
    for prefix in AIRPORT_PREFIXES:
        airport_cols[f"{prefix}_airport_lat"] = col(f"{prefix}_airport_lat").try_cast(
            "double"
        )
        airport_cols[f"{prefix}_airport_lon"] = col(f"{prefix}_airport_lon").try_cast(
            "double"
        )
        airport_cols[f"{prefix}_airport_tzoffset"] = (
            elapsed_micros(col(f"{prefix}_midnight"), utc_midnight(col("fl_date")))
            / SECOND
        )
    typed_flights = cast_flight_columns(
        _with_parsed_timestamps(_with_event_lines(flights))
    ).withColumns(airport_cols)
    return _expand_with_lines(typed_flights).select(
        *keep, *FLIGHT_FIELDS, *airport_cols, "event", "notify_time", "event_data"
    )


def _with_parsed_timestamps(flights: DataFrame) -> DataFrame:
    """Restore nulls, timestamps and local midnights for flights that were parsed from text."""
    if dict(flights.dtypes)["dep_time"] == "timestamp":
        return flights
    restored = with_midnights(empties_to_null(flights, FLIGHT_FIELDS))
    return restored.withColumns({name: parse_utc(col(name)) for name in CLOCKS})


def _format_fields(flights: DataFrame) -> dict[str, Column]:
    """Return a string expression per field. Times in flights parsed from text are already formatted."""
    dtypes = dict(flights.dtypes)
    return {
        name: format_utc(col(name)) if dtypes[name] == "timestamp" else col(name)
        for name in CORRECTED_FIELDS
    }


def _with_event_lines(flights: DataFrame) -> DataFrame:
    fields = _format_fields(flights)
    fields_by_event = {
        DEPARTED: {**fields, **dict.fromkeys(UNKNOWN_AT_DEPARTURE, lit(""))},
        ARRIVED: fields,
    }
    return flights.withColumns(
        {
            f"{event}_line": join_fields(
                *fields_by_event[event].values(), lit(event), fields[time_col]
            )
            for event, time_col in EVENT_CLOCKS.items()
        }
    )


def _expand_with_lines(flights: DataFrame) -> DataFrame:
    line_cols = [f"{event}_line" for event in EVENT_CLOCKS]
    return (
        expand_events(flights)
        .withColumn("event_data", by_event(*line_cols))
        .drop(*line_cols)
    )


def build_events_from_reports(reports: DataFrame, airports: DataFrame) -> DataFrame:
    """Build events directly from the latest report for each flight in the publisher's table.

    A flight produces no events if its latest report has a malformed time or an unknown airport. There
    is no fallback to older reports because the publisher has withdrawn them.
    """
    valid_reports = get_latest_reports(reports).filter(all_clocks_or_missing(*CLOCKS))
    flights = roll_overnight_times(
        clocks_to_utc(join_airports(valid_reports, airports, "inner"))
    )
    return expand_events(flights).select(
        "report_id",
        "event",
        "notify_time",
        "fl_date",
        "unique_carrier",
        "fl_num",
        "tail_num",
        "origin",
        "dest",
        "dep_time",
        "dep_delay",
        "taxi_out",
        "arr_delay",
    )
