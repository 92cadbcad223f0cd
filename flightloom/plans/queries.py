"""Batch jobs that run on the tables in a data folder.

Jobs write any output to a new folder under ``spark.checkpoint.dir``.
"""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from flightloom.functions.months import month_of
from flightloom.layout import CORRECTED_FIELDS
from flightloom.operators.airports import resolve_zones_from_boundaries
from flightloom.operators.archives import (
    extract_archive_lines,
    unpack,
    get_unreadable_archives,
)
from flightloom.operators.flights import (
    build_corrected_flights,
    select_flights_for_month,
    validate_lines,
)
from flightloom.operators.inventory import build_month_inventory
from flightloom.operators.partitioning import spread
from flightloom.operators.validation import validate_files
from flightloom.plans import inputs
from flightloom.plans.archive_recovery import recover_archives
from flightloom.plans.event_generation import (
    EventOutputs,
    generate_events,
    ingest_and_generate_events,
    load_airport_versions,
    quarantine,
)
from flightloom.plans.event_log import export_event_log
from flightloom.plans.event_refresh import RefreshableEventTable, compute_daily_totals
from flightloom.plans.flight_tables import (
    current_flights_table,
    load_flight_table,
    upsert_reports,
    build_report_history,
)
from flightloom.plans.ingest import backfill, catch_up, ingest, status_table
from flightloom.plans.line_repair import retry_quarantine
from flightloom.plans.pieces import (
    as_pieces,
    land_unvalidated,
    piece_table,
    upsert_and_summarize,
)
from flightloom.sinks.landing import LandingZone
from flightloom.sinks.tables import PartitionedTable, write_new_table
from flightloom.sinks.text import EVENTS_FOLDER, FLIGHTS_FOLDER
from flightloom.sources.tables import (
    AIRPORT_LINES,
    FLIGHT_ARCHIVES,
    FLIGHT_LINES,
    LANDED_FILES,
    ONTIME_REPORTS,
    ZONE_VERTICES,
)
from flightloom.workspace import materialize, make_unique_path, make_unique_name

log = logging.getLogger(__name__)

STATUS_COLUMNS = ("archive_path", "ym", "status", "rows_landed", "rows_dropped")
INITIAL_LOAD_CUTOFF = datetime.datetime(2016, 1, 1, tzinfo=datetime.UTC)


def extract_month(
    spark: SparkSession, data_dir: str, year: int = 2016, month: int = 2
) -> DataFrame:
    """Select the 27 flight columns for one month from the publisher's table."""
    return select_flights_for_month(ONTIME_REPORTS.read(spark, data_dir), year, month)


def unpack_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered lines of every readable archive, and write a report of the unreadable ones."""
    blocks = unpack(FLIGHT_ARCHIVES.read(spark, data_dir))
    report_folder = make_unique_path(spark, "unreadable-archives")
    if unreadable_count := write_new_table(
        get_unreadable_archives(blocks), report_folder
    ).count():
        log.warning(
            "%d unreadable archives are listed in %s", unreadable_count, report_folder
        )
    return extract_archive_lines(blocks)


def ingest_month(
    spark: SparkSession, data_dir: str, year: int = 2016, month: int = 2
) -> DataFrame:
    """Ingest one month and read its lines back from the landing zone."""
    folder = make_unique_path(spark, "ingest-month")
    landing = f"{folder}/landing"
    ingest(
        spark,
        FLIGHT_ARCHIVES.path(data_dir),
        landing,
        year,
        month,
        status_folder=f"{folder}/status",
    )
    return LandingZone(spark, landing).flight_rows()


def ingest_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the month after the latest listed one and return the status of its archives."""
    landing = make_unique_path(spark, "landing")
    listing = LANDED_FILES.path(data_dir)
    return ingest(
        spark, FLIGHT_ARCHIVES.path(data_dir), landing, landed_elsewhere=listing
    ).select(*STATUS_COLUMNS)


def ingest_until_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest months after the latest listed one until one is unavailable, and return a row per month attempted."""
    landing = make_unique_path(spark, "landing")
    listing = LANDED_FILES.path(data_dir)
    return catch_up(
        spark, FLIGHT_ARCHIVES.path(data_dir), landing, landed_elsewhere=listing
    )


def ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole inbox and return the status table."""
    folder = make_unique_path(spark, "backfill")
    backfill(
        spark,
        FLIGHT_ARCHIVES.path(data_dir),
        f"{folder}/landing",
        status_folder=f"{folder}/status",
    )
    return status_table(spark, f"{folder}/status").read().select(*STATUS_COLUMNS)


def ingest_unchecked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inbox without validation and read the lines back."""
    return land_unvalidated(
        FLIGHT_ARCHIVES.read(spark, data_dir),
        piece_table(spark, make_unique_path(spark, "pieces")),
    )


def recover_refused_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the flights from archives rejected only for their format, and read them back."""
    staged = recover_archives(
        spark, FLIGHT_ARCHIVES.path(data_dir), make_unique_path(spark, "recovered")
    )
    current = staged.current.withColumn("superseded", lit(False))
    return current.union(staged.superseded.withColumn("superseded", lit(True)))


def landed_month_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed months, any gaps between them and the next month due."""
    return build_month_inventory(inputs.load_raw_files(spark, data_dir))


def validate_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each landed file has the expected header and any content."""
    return validate_files(
        inputs.load_raw_files(spark, data_dir), FLIGHT_LINES.read(spark, data_dir)
    )


def reland_revised_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the inbox into a piece table of the landed files, and return the outcome for each piece."""
    return upsert_and_summarize(
        FLIGHT_ARCHIVES.read(spark, data_dir), _build_piece_table(spark, data_dir)
    )


def load_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one typed row per airport version."""
    return load_airport_versions(spark, AIRPORT_LINES.path(data_dir))


def assign_time_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the time zone of every airport version."""
    return resolve_zones_from_boundaries(
        AIRPORT_LINES.read(spark, data_dir), ZONE_VERTICES.read(spark, data_dir)
    )


def correct_flight_times(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return landed flights with UTC times and both airports' details. Invalid lines are quarantined."""
    validated = validate_lines(
        spread(FLIGHT_LINES.read(spark, data_dir)),
        inputs.airports(spark, data_dir),
        strict,
    )
    quarantine(validated, make_unique_path(spark, "quarantine"))
    return build_corrected_flights(validated).select(
        "file_path", "line_no", *CORRECTED_FIELDS
    )


def rejected_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the landed lines that fail validation, and return them with their rejection reasons."""
    return quarantine(
        inputs.load_validated_lines(spark, data_dir),
        make_unique_path(spark, "quarantine"),
    )


def retry_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the quarantined lines, and return each with its rejection reason before and after the repair."""
    folder = make_unique_path(spark, "retry")
    airports = inputs.airports(spark, data_dir)
    rejected = quarantine(
        validate_lines(spread(FLIGHT_LINES.read(spark, data_dir)), airports),
        f"{folder}/quarantine",
    )
    return retry_quarantine(rejected, airports, f"{folder}/retried")


def flight_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departure and arrival events with their UTC timestamps and the fields known at event time."""
    return inputs.load_current_events(spark, data_dir)


def events_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write corrected flights and events as text, and return the lines of both folders."""
    outputs = _generate_events(spark, data_dir)
    flights = outputs.flights.select(lit(FLIGHTS_FOLDER).alias("folder"), "line_text")
    return flights.unionByName(
        outputs.events.select(lit(EVENTS_FOLDER).alias("folder"), "line_text")
    )


def events_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write corrected flights as text and events as a typed table, and return the table."""
    return _generate_events(spark, data_dir, make_unique_name("flight_events")).events


def archives_to_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inbox, build the event table from the landed files, and return its daily totals."""
    sources = (
        table.path(data_dir)
        for table in (FLIGHT_ARCHIVES, AIRPORT_LINES, ZONE_VERTICES)
    )
    outputs = ingest_and_generate_events(
        spark,
        *sources,
        make_unique_path(spark, "events"),
        make_unique_name("flight_events"),
    )
    return compute_daily_totals(outputs.events)


def refresh_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event table, refresh it from the inbox, and return daily totals before and after.

    All totals are computed from the written table. Months whose files are unchanged by the refresh are read only once.
    """
    events = RefreshableEventTable(
        _build_piece_table(spark, data_dir),
        inputs.airports(spark, data_dir),
        make_unique_path(spark, "events"),
    )
    events.rebuild()
    totals_columns = ["fl_date", "event", "event_count", "last_time", "arr_delay_sum"]
    initial_files = events.table.files()
    initial_totals = materialize(
        compute_daily_totals(events.table.read()).select(totals_columns)
    )
    events.refresh(FLIGHT_ARCHIVES.read(spark, data_dir))
    changed_months = events.table.changed_since(initial_files)
    unchanged_totals = initial_totals.filter(
        ~month_of(col("fl_date")).isin(changed_months)
    )
    before = initial_totals.select(
        "fl_date", "event", col("event_count").alias("events_before")
    )
    after = (
        compute_daily_totals(events.table.read(changed_months))
        .select(totals_columns)
        .union(unchanged_totals)
    )
    return before.join(after, ["fl_date", "event"], "full").select(
        "fl_date",
        "event",
        coalesce("events_before", lit(0)).alias("events_before"),
        coalesce("event_count", lit(0)).alias("events_after"),
        "last_time",
        "arr_delay_sum",
    )


def load_typed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed lines into a typed table partitioned by flight month, and return it."""
    flights, _ = load_flight_table(
        FLIGHT_LINES.read(spark, data_dir), make_unique_path(spark, "typed-flights")
    )
    return flights


def upsert_flight_reports(
    spark: SparkSession,
    data_dir: str,
    first_load_until: datetime.datetime = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Load the reports before ``first_load_until``, upsert the rest, and return each flight's current state."""
    reports = ONTIME_REPORTS.read(spark, data_dir)
    table = current_flights_table(spark, make_unique_path(spark, "current-flights"))
    upsert_reports(reports.filter(col("reported_at") < first_load_until), table)
    upsert_reports(reports.filter(col("reported_at") >= first_load_until), table)
    return table.read().drop("ym")


def flight_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each flight's report with its validity period, and return the table."""
    return write_new_table(
        build_report_history(ONTIME_REPORTS.read(spark, data_dir)),
        make_unique_path(spark, "report-history"),
    )


def ordered_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all events as one gap-free sequence in time order, and return it."""
    return export_event_log(
        inputs.load_current_events(spark, data_dir),
        make_unique_path(spark, "event-log"),
    )


def _build_piece_table(spark: SparkSession, data_dir: str) -> PartitionedTable:
    pieces = piece_table(spark, make_unique_path(spark, "pieces"))
    pieces.overwrite(as_pieces(FLIGHT_LINES.read(spark, data_dir)))
    return pieces


def _generate_events(
    spark: SparkSession, data_dir: str, table_name: str | None = None
) -> EventOutputs:
    sources = (
        table.path(data_dir) for table in (AIRPORT_LINES, ZONE_VERTICES, FLIGHT_LINES)
    )
    return generate_events(
        spark, *sources, make_unique_path(spark, "events"), table_name
    )
