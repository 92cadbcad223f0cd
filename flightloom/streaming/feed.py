"""Shared code for jobs on the live feed: message deduplication and base classes for append and upsert jobs.

Messages may be duplicated, out of order or days late. Late data is never dropped, at the cost of
unbounded state growth.
"""

from abc import abstractmethod
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from flightloom.sinks.tables import PartitionedTable
from flightloom.streaming.job import StreamJob


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate messages within each Arrow batch.

    Streaming deduplication has no map-side combine before its shuffle, so a burst of redeliveries would
    otherwise send every duplicate to the same task.
    """
    for batch in batches:
        _, first_indices = np.unique(batch.column("message_id"), return_index=True)
        yield batch.take(first_indices)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ``message_id`` across micro-batches and restarts."""
    return messages.mapInArrow(
        _deduplicate_within_batches, messages.schema
    ).dropDuplicates(["message_id"])


class AppendJob(StreamJob):
    """Appends finalized rows through Spark's file sink, whose metadata log guarantees exactly-once output."""

    schema: str
    partition: str

    @abstractmethod
    def rows(self, feed: DataFrame) -> DataFrame:
        """Return the stream of rows to append."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = (
            self.rows(stream).writeStream.format("parquet").partitionBy(self.partition)
        )
        return writer.option("path", f"{self.folder}/table")

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/table")


class UpsertJob(StreamJob):
    """Runs a stateful aggregation and upserts the groups updated by each micro-batch into a table.

    Each group is written with its full totals, so replaying a batch is idempotent.
    """

    schema: str
    partition: str
    key: Sequence[str]

    @property
    def totals(self) -> PartitionedTable:
        """The table of aggregated results."""
        return self.table("table", self.schema, self.partition)

    @abstractmethod
    def aggregate(self, feed: DataFrame) -> DataFrame:
        """Return the streaming aggregation, with the columns of ``schema``."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.aggregate(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
        )

    def process(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert the groups updated by one micro-batch."""
        self.totals.upsert(updates, self.key)

    def result(self) -> DataFrame:
        return self.totals.read()
