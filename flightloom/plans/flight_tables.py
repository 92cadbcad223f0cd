"""Flight tables: typed flights parsed from landed lines, the latest report per flight, and report history."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, try_subtract

from flightloom.functions.months import month_of
from flightloom.layout import FLIGHT_KEY
from flightloom.operators.flights import parse_typed_flights
from flightloom.operators.latest import get_latest_reports
from flightloom.operators.partitioning import spread
from flightloom.operators.sequences import with_sequence_columns
from flightloom.sinks.partitions import collect_partition_values
from flightloom.sinks.tables import PartitionedTable, replace_table
from flightloom.sources.tables import ONTIME_REPORTS

log = logging.getLogger(__name__)


def load_flight_table(lines: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Overwrite the typed flight table in ``folder``. Return it and the number of lines dropped."""
    flights = replace_table(parse_typed_flights(spread(lines)), folder, "ym")
    dropped_count = lines.count() - flights.count()
    log.info("%d lines hold no dated flight and were dropped", dropped_count)
    return flights, dropped_count


def current_flights_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the table of each flight's latest report, partitioned by flight month."""
    return PartitionedTable(spark, folder, f"{ONTIME_REPORTS.schema}, ym string", "ym")


def upsert_reports(reports: DataFrame, table: PartitionedTable) -> None:
    """Upsert new, corrected and late-arriving reports into their month partitions.

    Existing and incoming reports are deduplicated together, so out-of-order or repeated merges
    never replace a newer report with an older one.
    """
    table.recover()
    incoming = reports.withColumn("ym", month_of(col("fl_date")))
    existing_months = set(table.partitions())
    months_to_merge = (
        [ym for ym in collect_partition_values(incoming, "ym") if ym in existing_months]
        if existing_months
        else []
    )
    needs_merge = col("ym").isin(months_to_merge)
    if months_to_merge:
        table.rewrite(
            get_latest_reports(
                table.read(months_to_merge).unionByName(incoming.filter(needs_merge))
            ),
            months_to_merge,
        )
    table.overwrite_partitions(get_latest_reports(incoming.filter(~needs_merge)))


def build_report_history(reports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 report history per flight. Each version is valid from its ``reported_at`` until the next."""
    versions = reports.select(
        "report_id", *FLIGHT_KEY, "reported_at", "arr_delay"
    ).distinct()
    sequenced = with_sequence_columns(
        versions,
        FLIGHT_KEY,
        ["reported_at", "report_id"],
        previous=struct("arr_delay"),
        following=col("reported_at"),
    )
    return sequenced.select(
        "report_id",
        *FLIGHT_KEY,
        col("position").cast("int").alias("version_no"),
        col("reported_at").alias("valid_from"),
        col("following").alias("valid_to"),
        col("following").isNull().alias("is_current"),
        "arr_delay",
        try_subtract("arr_delay", "previous.arr_delay").alias("arr_delay_change"),
    )
