"""Shared query inputs, derived from the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from flightloom.operators.events import build_events_from_reports
from flightloom.operators.flights import validate_lines
from flightloom.operators.inventory import filter_by_prefix
from flightloom.operators.latest import get_latest_reports
from flightloom.operators.partitioning import spread
from flightloom.plans.event_generation import load_airport_lookup
from flightloom.sources.tables import (
    AIRPORT_LINES,
    FLIGHT_LINES,
    LANDED_FILES,
    ONTIME_REPORTS,
    ZONE_VERTICES,
)


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lookup table of airport versions that have a time zone."""
    return load_airport_lookup(
        spark, AIRPORT_LINES.path(data_dir), ZONE_VERTICES.path(data_dir)
    )


def load_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed line with its parsed fields, airports and rejection reason, if any."""
    return validate_lines(
        spread(FLIGHT_LINES.read(spark, data_dir)), airports(spark, data_dir)
    )


def load_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the file listing, filtered to the raw flight data prefix."""
    return filter_by_prefix(LANDED_FILES.read(spark, data_dir))


def current_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest report for each flight."""
    return get_latest_reports(ONTIME_REPORTS.read(spark, data_dir))


def load_current_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build departure and arrival events from each flight's latest report."""
    return build_events_from_reports(
        ONTIME_REPORTS.read(spark, data_dir), airports(spark, data_dir)
    )
