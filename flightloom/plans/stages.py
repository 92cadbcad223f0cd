"""Individual ingest and event generation stages that run on the tables in a data folder.

The jobs chain these stages end to end. Running a stage in isolation exposes its intermediate
result, which helps to debug unexpected output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flightloom.functions import text
from flightloom.functions.instants import format_utc, parse_utc
from flightloom.functions.months import months_later, path_month, path_stem
from flightloom.layout import (
    CLOCKS,
    CORRECTED_FIELDS,
    FLIGHT_FIELDS,
    UNKNOWN_AT_DEPARTURE,
)
from flightloom.operators import flights
from flightloom.operators.airports import parse_airport_coordinates, join_airports
from flightloom.operators.archives import extract_archive_lines, unpack
from flightloom.operators.events import (
    expand_events,
    format_flight_line,
    build_typed_events,
)
from flightloom.operators.inventory import get_month_range, get_monthly_files
from flightloom.operators.validation import OK, UNEXPECTED_FORMAT, validate_files
from flightloom.plans import inputs
from flightloom.plans.pieces import as_pieces
from flightloom.sinks.catalog import replace_catalog_table
from flightloom.sinks.landing import LandingZone
from flightloom.sinks.partitions import collect_partition_values
from flightloom.sinks.text import write_event_lines, write_flight_lines
from flightloom.sources.tables import (
    AIRPORT_LINES,
    FLIGHT_ARCHIVES,
    FLIGHT_LINES,
    LANDED_FILES,
)
from flightloom.workspace import make_unique_path, make_unique_name

LINE_KEY = ("file_path", "line_no")


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the stem and month from the path of every listed file."""
    path = col("file_path")
    return LANDED_FILES.read(spark, data_dir).select(
        path, path_stem(path).alias("stem"), path_month(path).alias("ym")
    )


def next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's month and the following month."""
    files = get_monthly_files(inputs.load_raw_files(spark, data_dir))
    return files.select("file_path", "ym", months_later(col("ym")).alias("next_ym"))


def latest_landed_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest landed months, and the next month due."""
    return get_month_range(inputs.load_raw_files(spark, data_dir))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fully and lightly cleaned versions of every line in the inbox."""
    line = col("line_text")
    return extract_archive_lines(unpack(FLIGHT_ARCHIVES.read(spark, data_dir))).select(
        "archive_path",
        "line_no",
        text.clean_line(line).alias("cleaned"),
        text.clean_line_lightly(line).alias("lightly_cleaned"),
    )


def validate_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each landed file starts with the expected header."""
    return _load_file_statuses(spark, data_dir).select(
        "file_path", (col("status") != UNEXPECTED_FORMAT).alias("has_header")
    )


def validate_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each landed file with a valid header has content after it."""
    with_header = _load_file_statuses(spark, data_dir).filter(
        col("status") != UNEXPECTED_FORMAT
    )
    return with_header.select("file_path", (col("status") == OK).alias("has_content"))


def sink_month_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed files into the monthly partitions of a landing zone, and read their rows back."""
    line = col("line_text")
    pieces = as_pieces(FLIGHT_LINES.read(spark, data_dir)).filter(col("ym").isNotNull())
    flight_rows = pieces.withColumn("line_text", text.clean_line(line)).filter(
        text.is_flight_row(line)
    )
    zone = LandingZone(spark, make_unique_path(spark, "landing"))
    zone.replace_months(flight_rows, collect_partition_values(pieces, "ym"))
    return zone.flight_rows()


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop header rows from the landed lines, wherever they appear in a file."""
    return FLIGHT_LINES.read(spark, data_dir).filter(
        ~text.looks_like_header(col("line_text"))
    )


def filter_field_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed lines that have exactly 27 fields."""
    return FLIGHT_LINES.read(spark, data_dir).filter(
        text.has_flight_field_count(col("line_text"))
    )


def parse_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every landed flight row into 27 string columns."""
    flight_rows = FLIGHT_LINES.read(spark, data_dir).filter(
        text.is_flight_row(col("line_text"))
    )
    return flights.with_fields(flight_rows).select(*LINE_KEY, *FLIGHT_FIELDS)


def airport_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latitude and longitude of every airport version as strings."""
    return parse_airport_coordinates(AIRPORT_LINES.read(spark, data_dir))


def enrich_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich landed flight rows with both airports' coordinates and time zones, null for unknown airports."""
    enriched = join_airports(
        parse_flight_lines(spark, data_dir), inputs.airports(spark, data_dir)
    )
    return enriched.select(*LINE_KEY, *CORRECTED_FIELDS)


def local_clock_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the six local times of every valid line to UTC timestamps, before overnight rollover."""
    valid_flights = flights.get_valid_flights(
        inputs.load_validated_lines(spark, data_dir)
    )
    return flights.clocks_to_utc(valid_flights).select(*LINE_KEY, *CLOCKS)


def roll_overnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six UTC timestamps of every valid line, after overnight rollover."""
    return flights.roll_overnight_times(local_clock_to_utc(spark, data_dir))


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event time as formatted in the text outputs, and the timestamp parsed back from that string."""
    formatted = format_utc(col("notify_time"))
    return _load_events(spark, data_dir).select(
        *LINE_KEY,
        "event",
        formatted.alias("notify_text"),
        parse_utc(formatted).alias("notify_time")
    )


def serialize_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize every corrected flight as a 33-field line."""
    corrected = _load_corrected_flights(spark, data_dir)
    return corrected.select(*LINE_KEY, format_flight_line(corrected).alias("line_text"))


def mask_future_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event with the fields that are masked in departure events."""
    return _load_events(spark, data_dir).select(
        *LINE_KEY, "event", *UNKNOWN_AT_DEPARTURE
    )


def typed_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed rows of the event table without writing them."""
    return build_typed_events(_load_corrected_flights(spark, data_dir))


def sink_flights_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the corrected flights as text, and read them back."""
    return write_flight_lines(
        _load_corrected_flights(spark, data_dir), make_unique_path(spark, "flights")
    )


def sink_events_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the events as text, and read them back."""
    return write_event_lines(
        _load_corrected_flights(spark, data_dir), make_unique_path(spark, "events")
    )


def sink_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the event table, and read it back."""
    events = typed_event_rows(spark, data_dir)
    return replace_catalog_table(
        events, make_unique_name("flight_events"), make_unique_path(spark, "events")
    )


def _load_file_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_files(
        inputs.load_raw_files(spark, data_dir), FLIGHT_LINES.read(spark, data_dir)
    )


def _load_corrected_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights.build_corrected_flights(inputs.load_validated_lines(spark, data_dir))


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand_events(_load_corrected_flights(spark, data_dir))
