"""Audit queries that run against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flightloom.audits import airports, feed, ingest, landing, times
from flightloom.operators.airports import parse_airport_versions
from flightloom.operators.flights import build_corrected_flights, get_valid_flights
from flightloom.operators.partitioning import spread
from flightloom.plans import inputs
from flightloom.plans.pieces import piece_table
from flightloom.sources.tables import (
    AIRPORT_LINES,
    EVENT_FEED,
    FLIGHT_ARCHIVES,
    FLIGHT_LINES,
    ONTIME_REPORTS,
    ZONE_VERTICES,
)
from flightloom.workspace import make_unique_path


def explain_refused_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose the header of every archive or landed file rejected for an unexpected format."""
    archives = FLIGHT_ARCHIVES.read(spark, data_dir)
    lines = FLIGHT_LINES.read(spark, data_dir)
    return ingest.diagnose_rejected_headers(
        archives, inputs.load_raw_files(spark, data_dir), lines
    )


def quick_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extra and missing flight rows per piece in the quick ingest, relative to the validated ingest."""
    quick_landing = piece_table(spark, make_unique_path(spark, "pieces"))
    return ingest.compare_ingests(FLIGHT_ARCHIVES.read(spark, data_dir), quick_landing)


def dedupe_landed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one landed line per flight, with counts of its copies and conflicting variants."""
    return landing.deduplicate_flight_lines(FLIGHT_LINES.read(spark, data_dir))


def reconcile_source_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed flights with the publisher's table, counting missing, extra and stale records."""
    return landing.reconcile_flights(
        inputs.current_flights(spark, data_dir), FLIGHT_LINES.read(spark, data_dir)
    )


def revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights that ingesting the inbox would add, remove or update in the landed files."""
    return landing.find_pending_revisions(
        FLIGHT_LINES.read(spark, data_dir), FLIGHT_ARCHIVES.read(spark, data_dir)
    )


def landed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field per landed month to help detect data drift."""
    return landing.profile_fields(spread(FLIGHT_LINES.read(spark, data_dir)))


def corrected_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often corrected timestamps match the delays and taxi times reported on the same line."""
    return times.count_duration_errors(
        build_corrected_flights(inputs.load_validated_lines(spark, data_dir))
    )


def wall_clock_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flight times that the midnight rule converts incorrectly around DST transitions."""
    return times.find_dst_errors(
        get_valid_flights(inputs.load_validated_lines(spark, data_dir))
    )


def repair_flight_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift flight timestamps to the correct day where the overnight rollover rule fails."""
    return times.repair_day_offsets(
        build_corrected_flights(inputs.load_validated_lines(spark, data_dir))
    )


def zone_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scheduled duration errors per time zone pair to detect incorrectly assigned zones."""
    return times.compute_time_zone_errors(
        ONTIME_REPORTS.read(spark, data_dir), inputs.airports(spark, data_dir)
    )


def airport_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid versions in the airport file and count the landed flights that reference each one."""
    versions = parse_airport_versions(AIRPORT_LINES.read(spark, data_dir))
    lines = FLIGHT_LINES.read(spark, data_dir)
    return airports.find_invalid_airport_versions(
        versions, ZONE_VERTICES.read(spark, data_dir), lines
    )


def airport_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count references to an airport version other than the one in effect on the flight date."""
    versions = parse_airport_versions(AIRPORT_LINES.read(spark, data_dir))
    return airports.count_airport_version_mismatches(
        ONTIME_REPORTS.read(spark, data_dir), versions
    )


def route_distance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported distances with the great-circle distance between the airports."""
    versions = parse_airport_versions(AIRPORT_LINES.read(spark, data_dir))
    return airports.compute_distance_errors(
        ONTIME_REPORTS.read(spark, data_dir), versions
    )


def feed_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily percentiles of the feed's message lag, in minutes."""
    return feed.compute_message_lag(EVENT_FEED.read(spark, data_dir))


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights missing a departure or arrival event in the feed, per date and carrier."""
    return feed.count_missing_events(EVENT_FEED.read(spark, data_dir))
