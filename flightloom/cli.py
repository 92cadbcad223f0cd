"""Command-line interface: ``python -m flightloom <job> ...``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from flightloom.catalog import all_queries
from flightloom.operators.inventory import RAW_PREFIX
from flightloom.operators.validation import validate_files
from flightloom.plans.airport_corrections import CorrectableEvents
from flightloom.plans.archive_recovery import COLUMN_ALIASES, recover_archives
from flightloom.plans.event_generation import load_airport_lookup, write_events
from flightloom.plans.event_refresh import RefreshableEventTable
from flightloom.plans.ingest import FIRST_MONTH, backfill, catch_up, ingest
from flightloom.plans.pieces import as_lines, land_unvalidated, piece_table
from flightloom.plans.zone_boundaries import load_boundaries
from flightloom.session import build_session
from flightloom.sources.files import (
    list_files,
    read_archives,
    read_flight_lines,
    stream_archives,
)
from flightloom.streaming.landing import IncrementalIngest

MAX_DISPLAY_ROWS = 100

Job = Callable[[SparkSession, argparse.Namespace], DataFrame]
AddJob = Callable[[str, Job, str], argparse.ArgumentParser]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print a summary of its results."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("flightloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    args.job(spark, args).show(MAX_DISPLAY_ROWS, truncate=False)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _count_statuses(
        ingest(
            spark,
            args.inbox,
            args.landing,
            args.year,
            args.month,
            **_monthly_options(args)
        )
    )


def _run_catch_up(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return catch_up(spark, args.inbox, args.landing, **_monthly_options(args))


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _count_statuses(
        backfill(
            spark,
            args.inbox,
            args.landing,
            status_folder=args.status,
            strict=args.strict,
        )
    )


def _run_quick_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    lines = land_unvalidated(
        read_archives(spark, args.inbox), piece_table(spark, args.landing)
    )
    return lines.groupBy("ym").agg(count("*").alias("lines")).orderBy("ym")


def _run_recover(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    report = recover_archives(
        spark, args.inbox, args.staging, {**COLUMN_ALIASES, **dict(args.alias)}
    ).report
    return report.groupBy("outcome").agg(
        count("*").alias("archives"), F.sum("rows_recovered").alias("rows")
    )


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = IncrementalIngest(spark, args.folder, args.inbox)
    job.start(stream_archives(spark, args.inbox), args.every).awaitTermination()
    return _count_statuses(job.statuses.read())


def _run_validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    files = validate_files(
        list_files(spark, args.flights),
        read_flight_lines(spark, args.flights, numbered=True),
    )
    return files.groupBy("status").agg(
        count("*").alias("files"), F.min("file_path").alias("example")
    )


def _run_zones(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    _, problems = load_boundaries(spark, args.geojson, args.output, args.property)
    return problems


def _run_events(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    airports = _load_airports(spark, args)
    if args.pieces:
        lines = as_lines(piece_table(spark, args.pieces).read())
    else:
        lines = read_flight_lines(spark, args.flights, numbered=args.line_numbers)
    outputs = write_events(
        lines,
        airports,
        args.output,
        args.table,
        strict=args.strict,
        clock_rule=args.clock_rule,
    )
    return (
        outputs.rejected.groupBy("reason")
        .count()
        .withColumnRenamed("count", "rejected_lines")
    )


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    events = RefreshableEventTable(
        piece_table(spark, args.pieces), _load_airports(spark, args), args.events
    )
    if args.rebuild:
        events.rebuild()
    return _count_statuses(events.refresh(read_archives(spark, args.inbox)))


def _run_correct_airports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    table = CorrectableEvents(spark, args.folder)
    update_table = table.correct if table.revisions.partitions() else table.build
    update_table(
        read_flight_lines(spark, args.flights, numbered=True),
        _load_airports(spark, args),
    )
    return (
        table.changes.read()
        .groupBy("revision", "change_kind")
        .count()
        .orderBy("revision", "change_kind")
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    result = all_queries()[args.name](spark, args.data)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _load_airports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return load_airport_lookup(
        spark,
        args.airports,
        args.zones or args.zone_list,
        zone_list=bool(args.zone_list),
    )


def _monthly_options(args: argparse.Namespace) -> dict:
    options = {
        name: getattr(args, name)
        for name in ("landed_elsewhere", "prefix", "first_month", "strict")
    }
    return {**options, "status_folder": args.status}


def _count_statuses(statuses: DataFrame) -> DataFrame:
    return (
        statuses.groupBy("ym", "status")
        .count()
        .withColumnRenamed("count", "archives")
        .orderBy("ym", "status")
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flightloom", description="Spark jobs for airline on-time data."
    )
    parser.add_argument(
        "--master", help="the Spark master, if not given by spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(name: str, job: Job, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        return subparser

    _add_landing_jobs(add_job)
    _add_event_jobs(add_job)
    query_parser = add_job(
        "query", _run_query, "run a named query on a folder of tables"
    )
    query_parser.add_argument("name", choices=list(all_queries()), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    query_parser.add_argument(
        "--output", help="a new folder to save the result in, as Parquet"
    )
    return parser


def _add_landing_jobs(add_job: AddJob) -> None:
    ingest_parser = add_job(
        "ingest", _run_ingest, "land one month, by default the next one due"
    )
    catch_up_parser = add_job(
        "catch-up", _run_catch_up, "land month after month until no more is available"
    )
    backfill_parser = add_job(
        "backfill", _run_backfill, "land every month in the inbox"
    )
    for parser in (ingest_parser, catch_up_parser, backfill_parser):
        parser.add_argument(
            "--inbox", required=True, help="a folder of ZIP files, or an archive table"
        )
        parser.add_argument(
            "--landing", required=True, help="the folder of the landing zone"
        )
        parser.add_argument(
            "--status",
            help="the folder of a table that records what became of each archive",
        )
        parser.add_argument(
            "--strict",
            action="store_true",
            help="fail on an unreadable archive or a wrong header",
        )
    for parser in (ingest_parser, catch_up_parser):
        parser.add_argument(
            "--first-month",
            default=FIRST_MONTH,
            help="the yyyyMM to start an empty zone with",
        )
        parser.add_argument(
            "--landed-elsewhere",
            help="a folder or listing of files that count as landed",
        )
        parser.add_argument(
            "--prefix",
            default=RAW_PREFIX,
            help="where flight files lie within a listing table",
        )
    ingest_parser.add_argument("--year")
    ingest_parser.add_argument("--month")

    quick_parser = add_job(
        "quick-ingest", _run_quick_ingest, "land whole months without validation"
    )
    recover_parser = add_job(
        "recover",
        _run_recover,
        "stage the flights of downloads that were refused only for their form",
    )
    for parser in (quick_parser, recover_parser):
        parser.add_argument(
            "--inbox", required=True, help="a folder of ZIP files, or an archive table"
        )
    quick_parser.add_argument(
        "--landing", required=True, help="the folder of the piece table to land in"
    )
    recover_parser.add_argument(
        "--staging",
        required=True,
        help="where the recovered lines and the report are replaced",
    )
    recover_parser.add_argument(
        "--alias",
        nargs=2,
        action="append",
        default=[],
        metavar=("FOUND", "MEANS"),
        help="another name of a column",
    )

    watch_parser = add_job(
        "watch", _run_watch, "land archives piece by piece as they arrive"
    )
    watch_parser.add_argument("--inbox", required=True, help="a folder of ZIP files")
    watch_parser.add_argument(
        "--folder",
        required=True,
        help="where the pieces, statuses and checkpoint are kept",
    )
    watch_parser.add_argument(
        "--every", help="keep running, with a batch at intervals such as '10 minutes'"
    )

    validate_parser = add_job(
        "validate", _run_validate, "check the header and content of landed files"
    )
    validate_parser.add_argument(
        "--flights", required=True, help="a folder of flight files"
    )


def _add_event_jobs(add_job: AddJob) -> None:
    events_parser = add_job(
        "events", _run_events, "turn landed flights into corrected flights and events"
    )
    refresh_parser = add_job(
        "refresh",
        _run_refresh,
        "land new and revised pieces, and swap in only their events",
    )
    correct_parser = add_job(
        "correct-airports",
        _run_correct_airports,
        "build events once, then redo those of changed airports",
    )
    for parser in (events_parser, refresh_parser, correct_parser):
        parser.add_argument(
            "--airports", required=True, help="the airport CSV, plain or gzip"
        )
        zones_group = parser.add_mutually_exclusive_group(required=True)
        zones_group.add_argument(
            "--zones", help="the Parquet table of time zone boundaries"
        )
        zones_group.add_argument(
            "--zone-list", help="a CSV file or Parquet table of airport_id and tz"
        )

    input_group = events_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--flights", help="a flight file, a folder or a pattern")
    input_group.add_argument("--pieces", help="the folder of a piece table")
    events_parser.add_argument(
        "--output",
        required=True,
        help="the folder under which the outputs are replaced",
    )
    events_parser.add_argument(
        "--table", help="write events to this table and not as text"
    )
    events_parser.add_argument(
        "--strict", action="store_true", help="fail on a bad date, clock or airport"
    )
    events_parser.add_argument(
        "--line-numbers",
        action="store_true",
        help="number the rejected lines of text files",
    )
    events_parser.add_argument(
        "--clock-rule", choices=["midnight", "wall"], default="midnight"
    )

    refresh_parser.add_argument("--inbox", required=True, help="the archives to apply")
    refresh_parser.add_argument(
        "--pieces", required=True, help="the folder of the piece table"
    )
    refresh_parser.add_argument(
        "--events", required=True, help="the folder of its event table"
    )
    refresh_parser.add_argument(
        "--rebuild",
        action="store_true",
        help="first write the events of all landed pieces",
    )

    correct_parser.add_argument(
        "--flights",
        required=True,
        help="the flight files that the events are made from",
    )
    correct_parser.add_argument(
        "--folder",
        required=True,
        help="where the events, quarantine and change log are kept",
    )

    zones_parser = add_job(
        "zones", _run_zones, "turn GeoJSON time zones into a table of boundaries"
    )
    zones_parser.add_argument(
        "--geojson", required=True, help="a GeoJSON file, a folder or a pattern"
    )
    zones_parser.add_argument(
        "--property", default="tzid", help="the property that names a feature's zone"
    )
    zones_parser.add_argument(
        "--output", required=True, help="the folder that gets zone_vertices.parquet"
    )
