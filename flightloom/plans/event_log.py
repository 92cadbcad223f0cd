"""A globally ordered event log with sequence numbers, for consumers that replay history in order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flightloom.functions.instants import SECOND, elapsed_micros, utc_date, whole_units
from flightloom.layout import ARRIVED
from flightloom.operators.sequences import with_sequence_columns
from flightloom.sinks.tables import PartitionedTable


def number_events(events: DataFrame) -> DataFrame:
    """Number events from 1 in time order, and add the seconds elapsed since the previous event.

    On ties, departures sort before arrivals.
    """
    sortable_events = events.select(
        "notify_time",
        "event",
        "report_id",
        (col("event") == ARRIVED).alias("is_arrival"),
    )
    notify_time = col("notify_time")
    return with_sequence_columns(
        sortable_events,
        [],
        ["notify_time", "is_arrival", "report_id"],
        previous=notify_time,
    ).select(
        col("position").alias("event_no"),
        utc_date(notify_time).alias("event_day"),
        "notify_time",
        "event",
        "report_id",
        whole_units(elapsed_micros(col("previous"), notify_time), SECOND).alias(
            "wait_seconds"
        ),
    )


def export_event_log(events: DataFrame, folder: str) -> DataFrame:
    """Write the numbered events partitioned by UTC day and sorted within each file, and read them back.

    Each task already holds a contiguous range of the sequence, so no further shuffle is needed.
    """
    event_log = number_events(events)
    table = PartitionedTable(
        event_log.sparkSession,
        folder,
        event_log.schema,
        "event_day",
        sort_by=["event_no"],
        rebalance=False,
    )
    table.overwrite(event_log)
    return table.read()
