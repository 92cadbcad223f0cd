"""Parquet tables that are updated incrementally by partition."""

import dataclasses
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from flightloom.filesystem import (
    list_child_names,
    exists,
    move,
    remove_temp_path,
    touch,
)
from flightloom.operators.key_sets import KeySet
from flightloom.session import default_settings
from flightloom.sinks.partitions import (
    overwrite_partitions,
    get_partition_path,
    collect_partition_values,
    list_partitions,
)
from flightloom.sources.tables import empty_dataframe
from flightloom.workspace import materialize

# Readers skip names that start with an underscore.
REWRITES_FOLDER = "_rewrites"

# The glob for Spark's output files, and the prefix for files of rows that a rewrite retained unchanged.
PART_FILE_GLOB = "part-*"
RETAINED_FILE_PREFIX = "kept-"

# With one open writer per partition, a task buffers one row group per partition instead of all its rows.
# If a task writes to more partitions than this limit, Spark falls back to sorting the remaining rows.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
CONCURRENT_WRITER_OPTIONS = {"parquet.block.size": str(16 << 20)}


@dataclasses.dataclass(frozen=True)
class PartitionedTable:
    """A plain Parquet table partitioned by the ``partition`` column. Supports one writer at a time.

    Rows are rebalanced before writing, so a small partition gets one file and a large one is spread
    across many tasks. Disable ``rebalance`` if the input is already grouped by partition. Such input
    is written without sorting unless ``sort_by`` is set. ``options`` are passed to the Parquet writer.
    """

    spark: SparkSession
    folder: str
    schema: str | StructType
    partition: str
    sort_by: Sequence[str] = ()
    rebalance: bool = True
    options: Mapping[str, str] | None = None

    def partitions(self) -> list[str]:
        """Return the existing partition values."""
        return list_partitions(self.spark, self.folder, self.partition)

    def files(self) -> dict[str, list[str]]:
        """Return the file names per partition. Writes never reuse names, so unchanged names imply unchanged rows."""
        return {
            value: list_child_names(
                self.spark, get_partition_path(self.folder, self.partition, value)
            )
            for value in self.partitions()
        }

    def changed_since(self, snapshot: Mapping[str, list[str]]) -> list[str]:
        """Return the partitions written since ``snapshot`` was taken with :meth:`files`."""
        return [
            value
            for value, names in self.files().items()
            if names != snapshot.get(value)
        ]

    def read(
        self, partitions: Sequence[str] | None = None, skip_kept: bool = False
    ) -> DataFrame:
        """Read the given partitions, or all by default. The result is empty if the table does not exist yet.

        With ``skip_kept``, skip the rows retained unchanged by each partition's last :meth:`rewrite`.
        """
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        existing = self.partitions()
        selected = (
            existing if partitions is None else sorted(set(existing) & set(partitions))
        )
        if not selected:
            return empty_dataframe(self.spark, schema)
        paths = [
            get_partition_path(self.folder, self.partition, value) for value in selected
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(
            *paths, pathGlobFilter=PART_FILE_GLOB if skip_kept else None
        ).select(*schema.names)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``, preserving anything in the folder that is not a partition."""
        self.recover()
        if existing := self.partitions():
            self.overwrite_partitions(rows, existing)
        else:
            self.append(rows)

    def overwrite_partitions(
        self, rows: DataFrame, extra_partitions: Sequence[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows`` and those listed in ``extra_partitions``."""
        with self._arranged(rows) as (prepared_df, options):
            overwrite_partitions(
                prepared_df,
                self.folder,
                self.partition,
                extra_partitions,
                "parquet",
                options,
            )

    def overwrite_partition(self, rows: DataFrame, value: int | str) -> None:
        """Overwrite one partition with ``rows``, adding the partition column. Does not shuffle."""
        partition_df = rows.withColumn(self.partition, lit(value))
        overwrite_partitions(
            partition_df,
            self.folder,
            self.partition,
            [str(value)],
            options=self.options,
        )

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as new files."""
        with self._arranged(rows) as (prepared_df, options):
            prepared_df.write.mode("append").options(**options).partitionBy(
                self.partition
            ).parquet(self.folder)

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``rows``, replacing existing rows with the same partition value and ``key``."""
        self.recover()
        if self.partitions():
            rows = materialize(rows)
        self.replace(rows.select(*dict.fromkeys([self.partition, *key])), rows)

    def replace(
        self,
        delete_keys: DataFrame | KeySet,
        rows: DataFrame,
        affected_partitions: Sequence[str] | None = None,
    ) -> None:
        """Delete the rows that match ``delete_keys`` on all of its columns, and insert ``rows``.

        Only partitions with deletions are rewritten; the others are appended to. The operation is
        idempotent as long as ``delete_keys`` also matches the new rows. A caller that has just read
        the rows to delete can pass their partitions as ``affected_partitions`` to skip the lookup scan.
        """
        self.recover()
        if not self.partitions():
            self.append(rows)
            return
        key_set = (
            delete_keys
            if isinstance(delete_keys, KeySet)
            else KeySet.of(delete_keys.distinct())
        )
        if affected_partitions is None:
            candidates = (
                collect_partition_values(key_set.keys, self.partition)
                if self.partition in key_set.keys.columns
                else None
            )
            affected_partitions = collect_partition_values(
                key_set.matching(self.read(candidates)), self.partition
            )
        if affected_partitions:
            self.rewrite(
                rows,
                affected_partitions,
                kept=key_set.others(self.read(affected_partitions)),
            )
        else:
            self.append(rows)

    def rewrite(
        self, rows: DataFrame, partitions: Sequence[str], kept: DataFrame | None = None
    ) -> None:
        """Replace ``partitions`` with rows derived from them, and append any rows for other partitions.

        Swapping a partition is not atomic, and rerunning the job could not restore rows lost
        mid-swap. The new data is therefore staged first for :meth:`recover`, which must be called
        before deriving the rows. The rows retained in those partitions (``kept``) and the rows for
        other partitions are written only once: their staged files are then moved into place.
        """
        staging_dir = f"{self.folder}/{REWRITES_FOLDER}/{uuid.uuid4().hex}"
        staging_table = self._copy_in(staging_dir)
        staging_table.append(rows)
        if kept is not None:
            self._copy_in(staging_dir, "kept").append(kept)
        for value in partitions:
            touch(self.spark, f"{staging_dir}/replaces/{value}")
        touch(self.spark, f"{staging_dir}/ready")
        self._publish(staging_dir)
        remove_temp_path(self.spark, f"{staging_dir}/ready")
        self._move_in(
            staging_table,
            [value for value in staging_table.partitions() if value not in partitions],
        )
        remove_temp_path(self.spark, staging_dir)

    def recover(self) -> None:
        """Publish the staged partitions of any :meth:`rewrite` that was interrupted in an earlier run."""
        for name in list_child_names(self.spark, f"{self.folder}/{REWRITES_FOLDER}"):
            staging_dir = f"{self.folder}/{REWRITES_FOLDER}/{name}"
            if exists(self.spark, f"{staging_dir}/ready") and not exists(
                self.spark, f"{staging_dir}/recovered"
            ):
                self._publish(staging_dir)
                touch(self.spark, f"{staging_dir}/recovered")

    def _copy_in(self, staging_dir: str, name: str = "rows") -> "PartitionedTable":
        return dataclasses.replace(self, folder=f"{staging_dir}/{name}")

    def _publish(self, staging_dir: str) -> None:
        """Publish a staged rewrite. Skip a completed swap, as the table has the only copy of moved retained files."""
        partitions = list_child_names(self.spark, f"{staging_dir}/replaces")
        if not exists(self.spark, f"{staging_dir}/swapped"):
            rows = self._copy_in(staging_dir).read(partitions)
            dataclasses.replace(self, rebalance=False).overwrite_partitions(
                rows, partitions
            )
            touch(self.spark, f"{staging_dir}/swapped")
        self._move_in(
            self._copy_in(staging_dir, "kept"), partitions, RETAINED_FILE_PREFIX
        )

    def _move_in(
        self,
        staging_table: "PartitionedTable",
        partitions: Sequence[str],
        prefix: str = "",
    ) -> None:
        """Move staged files into this table. A target may already exist if the store moves by copy and delete."""
        for value in partitions:
            source, target = (
                get_partition_path(table.folder, self.partition, value)
                for table in (staging_table, self)
            )
            for name in list_child_names(self.spark, source):
                if not exists(self.spark, f"{target}/{prefix}{name}"):
                    move(self.spark, f"{source}/{name}", f"{target}/{prefix}{name}")
        self.spark.catalog.refreshByPath(self.folder)

    @contextmanager
    def _arranged(
        self, rows: DataFrame
    ) -> Iterator[tuple[DataFrame, Mapping[str, str]]]:
        """Yield the prepared DataFrame and writer options. The write must run inside the ``with`` block."""
        options = self.options or {}
        if self.rebalance or self.sort_by:
            balanced_df = (
                rows.hint("rebalance", self.partition) if self.rebalance else rows
            )
            yield balanced_df.sortWithinPartitions(
                self.partition, *self.sort_by
            ), options
        else:
            with default_settings(rows.sparkSession, CONCURRENT_WRITER_SETTINGS):
                yield rows, {**CONCURRENT_WRITER_OPTIONS, **options}


def replace_table(rows: DataFrame, folder: str, partition_col: str) -> DataFrame:
    """Overwrite a :class:`PartitionedTable` with ``rows`` and read it back."""
    table = PartitionedTable(rows.sparkSession, folder, rows.schema, partition_col)
    table.overwrite(rows)
    return table.read()


def write_new_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as Parquet to a folder that does not exist yet, and read them back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
