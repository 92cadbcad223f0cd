"""Generate corrected flights and their events from airports and landed flights.

A job writes these folders under its output folder, and overwrites them on each run:

- ``rejected``: invalid lines, partitioned by reason
- ``all_flights``: corrected flights as 33-field text
- ``all_events`` or ``event_table``: events as 35-field text, or as a typed table

The raw text is read and validated once, and flights are never shuffled. Events are built from the
written flights, whose times are already converted and formatted. All outputs are staged and then
swapped in together, so a failed run leaves the last successful outputs intact.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json, when

from flightloom.filesystem import make_folder, move
from flightloom.functions.text import evaluate_once
from flightloom.operators.airports import (
    build_airport_lookup,
    parse_airport_versions,
    resolve_zones_from_boundaries,
    resolve_zones_from_list,
)
from flightloom.operators.events import (
    build_events_with_lines,
    format_flight_line,
    parse_flight_text,
    build_typed_events,
)
from flightloom.operators.flights import (
    ClockRule,
    correct_flights_keeping_rejects,
    rejected_lines,
    validate_lines,
)
from flightloom.operators.partitioning import spread
from flightloom.plans.ingest import backfill
from flightloom.session import default_settings
from flightloom.sinks.catalog import staged_with_table
from flightloom.sinks.landing import LandingZone
from flightloom.sinks.staging import staged
from flightloom.sinks.tables import PartitionedTable, replace_table
from flightloom.sinks.text import EVENTS_FOLDER, FLIGHTS_FOLDER, read_output_lines
from flightloom.sources.files import (
    read_airport_lines,
    read_flight_lines,
    read_zone_list,
    read_zone_vertices,
)
from flightloom.workspace import materialize_table

REJECTED_FOLDER = "rejected"
REJECTED_SCHEMA = "file_path string, line_no bigint, reason string, line_text string"
EVENT_TABLE_FOLDER = "event_table"

# Concurrent writers let a task write both flights and rejects without sorting by the partition column.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


@dataclass(frozen=True)
class EventOutputs:
    """The outputs of a run, read back from storage."""

    rejected: DataFrame
    flights: DataFrame
    events: DataFrame


def load_airport_versions(spark: SparkSession, airport_file: str) -> DataFrame:
    """Load one typed row per airport version from a plain or gzipped CSV file, or from a line table."""
    return parse_airport_versions(read_airport_lines(spark, airport_file))


def load_airport_lookup(
    spark: SparkSession, airport_file: str, zone_file: str, zone_list: bool = False
) -> DataFrame:
    """Resolve each airport version's time zone once, and return a reusable lookup for joining to flights.

    ``zone_file`` contains boundary vertices or, if ``zone_list`` is set, a mapping of ``airport_id`` to ``tz``.
    """
    lines = read_airport_lines(spark, airport_file)
    if zone_list:
        return build_airport_lookup(
            resolve_zones_from_list(lines, read_zone_list(spark, zone_file))
        )
    return build_airport_lookup(
        resolve_zones_from_boundaries(lines, read_zone_vertices(spark, zone_file))
    )


def generate_events(
    spark: SparkSession,
    airport_file: str,
    zone_file: str,
    flight_files: str,
    output_folder: str,
    table_name: str | None = None,
    *,
    zone_list: bool = False,
    numbered: bool = False,
    traced: bool = False,
    strict: bool = False,
    clock_rule: ClockRule = "midnight",
) -> EventOutputs:
    """Write corrected flights as text, and their events as text or as the table ``table_name``.

    The airport file and the flight files may be plain text, gzip or line tables.

    - ``zone_list``: read time zones from a per-airport list instead of boundary polygons.
    - ``numbered``: add line numbers to rejected lines from text files, at the cost of copying the text.
    - ``traced``: prepend the lineage columns ``file_path`` and ``line_no`` to the event table.
    - ``strict``: fail the job on an invalid date, an invalid clock time or an unknown airport.
    """
    airports = load_airport_lookup(spark, airport_file, zone_file, zone_list)
    lines = read_flight_lines(spark, flight_files, numbered or traced)
    return write_events(
        lines,
        airports,
        output_folder,
        table_name,
        traced=traced,
        strict=strict,
        clock_rule=clock_rule,
    )


def ingest_and_generate_events(
    spark: SparkSession,
    inbox: str,
    airport_file: str,
    zone_file: str,
    output_folder: str,
    table_name: str,
) -> EventOutputs:
    """Run ingestion and event generation end to end.

    Ingested data is written to ``landing`` and its status report to ``status``, alongside the other outputs.
    """
    landing_zone = LandingZone(spark, f"{output_folder}/landing")
    backfill(spark, inbox, landing_zone.folder, status_folder=f"{output_folder}/status")
    return write_events(
        landing_zone.lines(),
        load_airport_lookup(spark, airport_file, zone_file),
        output_folder,
        table_name,
    )


def write_events(
    lines: DataFrame,
    airports: DataFrame,
    output_folder: str,
    table_name: str | None = None,
    *,
    traced: bool = False,
    strict: bool = False,
    clock_rule: ClockRule = "midnight",
) -> EventOutputs:
    """Like :func:`generate_events`, but takes the lines and airport lookup as DataFrames."""
    spark = lines.sparkSession
    outcomes = build_line_outcomes(
        validate_lines(spread(lines), airports, strict), clock_rule
    )
    if traced:
        outcomes = materialize_table(outcomes, "screened-lines")

    staging_context = staged(spark, output_folder)
    if table_name:
        staging_context = staged_with_table(
            spark, output_folder, EVENT_TABLE_FOLDER, table_name
        )
    with staging_context as staging:
        flight_lines = _write_flights_and_rejects(outcomes, staging)
        flights = parse_flight_text(
            outcomes.filter(col("reason").isNull()) if traced else flight_lines
        )
        if table_name:
            events = build_typed_events(
                flights, keep=["file_path", "line_no"] if traced else []
            )
            events.write.parquet(f"{staging}/{EVENT_TABLE_FOLDER}")
        else:
            build_events_with_lines(flights).select("event_data").write.text(
                f"{staging}/{EVENTS_FOLDER}"
            )
    return EventOutputs(
        _rejected_table(spark, output_folder).read(),
        read_output_lines(spark, f"{output_folder}/{FLIGHTS_FOLDER}"),
        (
            spark.table(table_name)
            if table_name
            else read_output_lines(spark, f"{output_folder}/{EVENTS_FOLDER}")
        ),
    )


def build_line_outcomes(
    validated_lines: DataFrame, clock_rule: ClockRule = "midnight"
) -> DataFrame:
    """Return each validated line with its file path, line number and rejection ``reason``.

    Where ``reason`` is null, ``line_text`` is the corrected flight.
    """
    corrected = correct_flights_keeping_rejects(validated_lines, clock_rule)
    output_text = when(col("reason").isNull(), col("flight_line")).otherwise(
        col("line_text")
    )
    return corrected.withColumn(
        "flight_line", evaluate_once(format_flight_line(corrected))
    ).select("file_path", "line_no", "reason", output_text.alias("line_text"))


def quarantine(validated_lines: DataFrame, folder: str) -> DataFrame:
    """Write the rejected lines partitioned by reason, and read them back."""
    return replace_table(rejected_lines(validated_lines), folder, "reason")


def _rejected_table(spark: SparkSession, output_folder: str) -> PartitionedTable:
    return PartitionedTable(
        spark, f"{output_folder}/{REJECTED_FOLDER}", REJECTED_SCHEMA, "reason"
    )


def _write_flights_and_rejects(outcomes: DataFrame, staging: str) -> DataFrame:
    """Split flights from rejects in a single partitioned write, and return the flights.

    The few rejects are serialized as JSON, then read back and appended to the rejected table.
    """
    spark = outcomes.sparkSession
    is_flight = col("reason").isNull()
    output_text = when(is_flight, col("line_text")).otherwise(to_json(struct("*")))
    with default_settings(spark, CONCURRENT_WRITER_SETTINGS):
        outcomes.select(output_text, is_flight.alias("usable")).write.partitionBy(
            "usable"
        ).text(f"{staging}/_lines")
    flights_path, rejects_path = (
        f"{staging}/_lines/usable={value}" for value in ("true", "false")
    )
    rejected_table = _rejected_table(spark, staging)
    for possibly_missing_path in (flights_path, rejects_path, rejected_table.folder):
        make_folder(spark, possibly_missing_path)
    rejected_table.append(spark.read.schema(REJECTED_SCHEMA).json(rejects_path))
    move(spark, flights_path, f"{staging}/{FLIGHTS_FOLDER}")
    return read_output_lines(spark, f"{staging}/{FLIGHTS_FOLDER}")
