"""Base class for streaming jobs: output folder, checkpointing and query execution."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flightloom.operators.partitioning import (
    SHUFFLE_PARTITIONS,
    get_fixed_partition_count,
)
from flightloom.session import default_settings
from flightloom.sinks.tables import PartitionedTable

# State grows with the feed, so keep it off-heap in RocksDB and use changelog checkpointing to
# upload only each batch's changes. Session settings override these defaults.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each state store would otherwise preallocate 4 MiB of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in ``folder``.

    A new job created with the same folder resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to ``stream`` and return the writer for its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``, or ``availableNow`` by default."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.writer(stream)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        spark = stream.sparkSession
        with default_settings(
            spark,
            {
                **STATE_SETTINGS,
                SHUFFLE_PARTITIONS: str(get_fixed_partition_count(spark)),
            },
        ):
            return writer.start()

    def run(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def table(self, name: str, schema: str, partition_col: str) -> PartitionedTable:
        """Return the partitioned table ``name`` under the job's folder."""
        return PartitionedTable(
            self.spark, f"{self.folder}/{name}", schema, partition_col
        )
