"""The monthly ingest: unzip, clean, validate and land the publisher's archives.

Every job takes ``inbox``, a folder of ZIP files or an archive table, and ``landing``, the folder
of a :class:`~flightloom.sinks.landing.LandingZone`. The inbox is never modified. Given a
``status_folder``, a job also records the status of each archive there. An invalid archive doesn't
block the others, unless the job is ``strict``, in which case the run fails before writing anything.
"""

import logging
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count_if, lit, when

from flightloom.functions.months import path_month
from flightloom.operators.archives import (
    LANDED,
    STATUS_SCHEMA,
    STATUSES,
    UNREADABLE,
    resolve_archive_statuses,
    get_lines_to_land,
    unpack_monthly,
)
from flightloom.operators.inventory import RAW_PREFIX, filter_by_prefix, get_month_range
from flightloom.operators.validation import DATA_UNAVAILABLE, UNEXPECTED_FORMAT
from flightloom.sinks.landing import LandingZone
from flightloom.sinks.tables import PartitionedTable
from flightloom.sources.files import list_files, read_archives
from flightloom.sources.tables import is_table_path
from flightloom.workspace import materialize_and_measure

log = logging.getLogger(__name__)

FIRST_MONTH = "201501"
FAILED = "failed"


class RejectedArchivesError(ValueError):
    """Raised in strict mode when archives are unreadable or lack the expected header."""


def ingest(
    spark: SparkSession,
    inbox: str,
    landing: str,
    year: int | str | None = None,
    month: int | str | None = None,
    *,
    landed_elsewhere: str | None = None,
    prefix: str = RAW_PREFIX,
    first_month: str = FIRST_MONTH,
    status_folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest one month and return the status of each of its archives.

    If ``year`` or ``month`` is missing or empty, :func:`get_next_month_due` picks the month, taking
    the files in ``landed_elsewhere`` into account (see :func:`get_latest_listed_month`). Only that
    month's partition is overwritten. Without a valid archive the landing zone is unchanged. This is
    not an error, as the data may not be published yet.
    """
    zone = LandingZone(spark, landing)
    if year in (None, "") or month in (None, ""):
        ym = get_next_month_due(
            zone, get_latest_listed_month(spark, landed_elsewhere, prefix), first_month
        )
    else:
        ym = format_year_month(int(year), int(month))
    return _land_archives(
        _filter_by_month(read_archives(spark, inbox), ym), zone, status_folder, strict
    )


def backfill(
    spark: SparkSession,
    inbox: str,
    landing: str,
    *,
    status_folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest every month in the inbox in one pass and return the status of each archive."""
    return _land_archives(
        read_archives(spark, inbox), LandingZone(spark, landing), status_folder, strict
    )


def catch_up(
    spark: SparkSession,
    inbox: str,
    landing: str,
    *,
    landed_elsewhere: str | None = None,
    prefix: str = RAW_PREFIX,
    first_month: str = FIRST_MONTH,
    status_folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest consecutive months until one has no valid data, and return one row per month attempted.

    Progress is read from the landing zone on each iteration, so a restarted job resumes where it stopped.
    """
    zone = LandingZone(spark, landing)
    archives = read_archives(spark, inbox)
    latest_listed = get_latest_listed_month(spark, landed_elsewhere, prefix)
    runs = []
    for run_no in count(1):
        ym = get_next_month_due(zone, latest_listed, first_month)
        runs.append(
            _summarize_run(
                _land_archives(
                    _filter_by_month(archives, ym), zone, status_folder, strict
                ),
                run_no,
                ym,
            )
        )
        if ym not in zone.months():
            break
    return reduce(DataFrame.unionByName, runs)


def get_latest_listed_month(
    spark: SparkSession, path: str | None, prefix: str = RAW_PREFIX
) -> str | None:
    """Return the latest month among the files in a folder, or under ``prefix`` in a store-wide listing table."""
    if path is None:
        return None
    files = list_files(spark, path)
    return get_month_range(
        filter_by_prefix(files, prefix) if is_table_path(path) else files
    ).first()["latest_ym"]


def get_next_month_due(
    zone: LandingZone, latest_listed: str | None = None, first_month: str = FIRST_MONTH
) -> str:
    """Return the month after the latest one landed, in the zone or elsewhere. Earlier gaps are not detected."""
    latest = max([*zone.months(), latest_listed or ""])
    if not latest:
        return first_month
    year_offset, month_index = divmod(int(latest[4:]), 12)
    return format_year_month(int(latest[:4]) + year_offset, month_index + 1)


def format_year_month(year: int, month: int) -> str:
    """Format a year and month as ``yyyyMM``."""
    if not (1 <= year <= 9999 and 1 <= month <= 12):
        raise ValueError(f"there is no month {month} of year {year}")
    return f"{year:04d}{month:02d}"


def status_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the table holding each archive's status as of the last run that processed its month."""
    return PartitionedTable(spark, folder, STATUS_SCHEMA, "ym")


def _filter_by_month(archives: DataFrame, ym: str) -> DataFrame:
    """Filter archives to ``ym``. The exact predicate can't be pushed down to Parquet, so add a looser one that can."""
    path = col("archive_path")
    contains_month = path.contains(ym) | path.contains(f"{ym[:4]}{int(ym[4:])}")
    return archives.filter(contains_month & (path_month(path) == ym))


def _land_archives(
    archives: DataFrame, zone: LandingZone, status_folder: str | None, strict: bool
) -> DataFrame:
    status = col("status")
    blocks = unpack_monthly(archives)
    statuses, metrics = materialize_and_measure(
        resolve_archive_statuses(blocks),
        months=collect_set(when(status == LANDED, col("ym"))),
        **{name: count_if(status == name) for name in STATUSES},
        rows_landed=F.sum("rows_landed"),
        rows_dropped=F.sum("rows_dropped"),
    )
    rejected_count = metrics[UNREADABLE] + metrics[UNEXPECTED_FORMAT]
    if strict and rejected_count:
        example = statuses.filter(status.isin(UNREADABLE, UNEXPECTED_FORMAT)).first()
        raise RejectedArchivesError(
            f"{rejected_count} archives were refused, such as {example.archive_path}: {example.status}, {example.problem}"
        )
    if metrics["months"]:
        zone.replace_months(get_lines_to_land(blocks, statuses), metrics["months"])
    if status_folder:
        status_table(zone.spark, status_folder).overwrite_partitions(statuses)
    level = logging.WARNING if rejected_count else logging.INFO
    log.log(
        level,
        "ingest: %s",
        {name: value for name, value in metrics.items() if value} or "no archives",
    )
    return statuses


def _summarize_run(statuses: DataFrame, run_no: int, ym: str) -> DataFrame:
    status = col("status")
    landed_count = count_if(status == LANDED)
    outcome = (
        when(landed_count > 0, LANDED)
        .when(count_if(status.isin(UNREADABLE, UNEXPECTED_FORMAT)) > 0, FAILED)
        .otherwise(DATA_UNAVAILABLE)
    )
    return statuses.select(
        lit(run_no).alias("run_no"),
        lit(ym).alias("ym"),
        outcome.alias("outcome"),
        F.count("*").alias("archives_seen"),
        landed_count.alias("archives_landed"),
        coalesce(F.sum("rows_landed"), lit(0)).alias("rows_landed"),
    )
