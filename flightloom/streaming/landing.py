"""Streaming versions of the two batch jobs: archives to raw lines, and raw lines to events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from flightloom.functions.text import is_flight_row
from flightloom.layout import EVENT_TABLE_SCHEMA
from flightloom.operators.archives import STATUS_SCHEMA, UNREADABLE
from flightloom.operators.events import build_typed_events
from flightloom.operators.flights import (
    build_corrected_flights,
    rejected_lines,
    validate_lines,
)
from flightloom.operators.partitioning import spread
from flightloom.plans.pieces import land_pieces, piece_table
from flightloom.sources.files import list_zero_byte_archives
from flightloom.streaming.job import StreamJob


class IncrementalIngest(StreamJob):
    """Ingests archives as they arrive in the inbox.

    A late-arriving older archive changes nothing, and a replayed batch overwrites its own pieces and
    statuses. Spark's streaming file source skips zero-byte files, so pass the ``inbox`` folder to have
    each batch detect and report new ones.
    """

    def __init__(self, spark: SparkSession, folder: str, inbox: str | None = None):
        super().__init__(spark, folder)
        self.inbox = inbox
        self.pieces = piece_table(spark, f"{folder}/pieces")
        self.statuses = self.table(
            "status", f"{STATUS_SCHEMA}, batch_id bigint", "batch_id"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.process)

    def process(self, archives: DataFrame, batch_id: int) -> None:
        """Ingest one micro-batch of archives and record the status of each."""
        if self.inbox:
            reported = self.statuses.read().filter(
                (col("status") == UNREADABLE) & (col("batch_id") != batch_id)
            )
            empty_archives = list_zero_byte_archives(archives.sparkSession, self.inbox)
            archives = archives.union(
                empty_archives.join(reported, "archive_path", "left_anti")
            )
        statuses = land_pieces(archives, self.pieces)
        self.statuses.overwrite_partitions(
            statuses.withColumn("batch_id", lit(batch_id))
        )

    def result(self) -> DataFrame:
        return (
            self.pieces.read()
            .filter(is_flight_row(col("line_text")))
            .select("ym", "stem", "line_text")
        )


class LinesToEvents(StreamJob):
    """Converts incoming flight lines to typed events and quarantines invalid lines.

    Both tables are partitioned by batch ID, so a replayed batch overwrites its own partition.
    """

    def __init__(self, spark: SparkSession, folder: str, airports: DataFrame):
        super().__init__(spark, folder)
        self.airports = airports
        lineage_ddl = "batch_id bigint, file_path string, line_no bigint"
        self.events = self.table(
            "events", f"{lineage_ddl}, {EVENT_TABLE_SCHEMA}", "batch_id"
        )
        self.rejected = self.table(
            "rejected", f"{lineage_ddl}, reason string, line_text string", "batch_id"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.process)

    def process(self, lines: DataFrame, batch_id: int) -> None:
        """Write the events and rejected lines of one micro-batch."""
        validated = validate_lines(spread(lines), self.airports)
        events = build_typed_events(
            build_corrected_flights(validated), keep=["file_path", "line_no"]
        )
        self.rejected.overwrite_partition(rejected_lines(validated), batch_id)
        self.events.overwrite_partition(events, batch_id)

    def result(self) -> DataFrame:
        return self.events.read().drop("batch_id")
