"""Write corrected flights and events as sharded text files without a header."""

from pyspark.sql import DataFrame, SparkSession

from flightloom.operators.events import build_events_with_lines, format_flight_line
from flightloom.sinks.staging import staged

FLIGHTS_FOLDER = "all_flights"
EVENTS_FOLDER = "all_events"


def write_flight_lines(flights: DataFrame, output_folder: str) -> DataFrame:
    """Overwrite ``all_flights`` with one 33-field line per corrected flight, and read ``line_text`` back."""
    return _overwrite_lines(
        flights.select(format_flight_line(flights)), output_folder, FLIGHTS_FOLDER
    )


def write_event_lines(flights: DataFrame, output_folder: str) -> DataFrame:
    """Overwrite ``all_events`` with one 35-field line per flight event, and read ``line_text`` back."""
    return _overwrite_lines(
        build_events_with_lines(flights).select("event_data"),
        output_folder,
        EVENTS_FOLDER,
    )


def read_output_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a text output as a single ``line_text`` column."""
    return spark.read.schema("line_text string").text(folder, lineSep="\n")


def _overwrite_lines(lines: DataFrame, output_folder: str, name: str) -> DataFrame:
    with staged(lines.sparkSession, output_folder) as staging_dir:
        lines.write.text(f"{staging_dir}/{name}")
    return read_output_lines(lines.sparkSession, f"{output_folder}/{name}")
