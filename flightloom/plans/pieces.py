"""Incremental ingest by piece (one source file), for publishers that revise parts of a month.

Plain CSV folders don't track which piece a line came from, and partitioning by piece would create
millions of small files. The piece table partitions the same lines by month and stores their file
stem and line number, so that one piece can be replaced without affecting the others.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from flightloom.functions.months import path_month, path_stem
from flightloom.functions.text import is_flight_row
from flightloom.operators.archives import (
    LANDED,
    ONTIME_MEMBER,
    resolve_archive_statuses,
    get_lines_to_land,
    extract_unvalidated_lines,
    unpack_monthly,
)
from flightloom.sinks.partitions import collect_partition_values
from flightloom.sinks.tables import PartitionedTable
from flightloom.workspace import materialize

PIECE_SCHEMA = "ym string, stem string, line_no bigint, line_text string"
VERSION_SCHEMA = "ym string, stem string, modified_at timestamp, archive_path string"


def piece_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the piece table in ``folder``. Each file is sorted by stem and line number."""
    return PartitionedTable(
        spark, folder, PIECE_SCHEMA, "ym", sort_by=("stem", "line_no"), rebalance=False
    )


def as_pieces(lines: DataFrame) -> DataFrame:
    """Convert landed lines to the piece table schema, rebalanced by month to match unpacked archives."""
    path = col("file_path")
    pieces = lines.select(
        path_month(path).alias("ym"),
        path_stem(path).alias("stem"),
        "line_no",
        "line_text",
    )
    return pieces.hint("rebalance", "ym")


def as_lines(pieces: DataFrame) -> DataFrame:
    """Convert piece table rows to input lines for event generation, using the stem as the file path."""
    return pieces.select(col("stem").alias("file_path"), "line_no", "line_text")


def land_pieces(archives: DataFrame, pieces: PartitionedTable) -> DataFrame:
    """Upsert new and revised pieces, and return the status of each archive.

    An invalid archive never deletes existing rows, and months without a valid archive are unchanged.
    The table tracks the archive versions it has ingested, so a late-arriving older version is ignored.
    """
    blocks = unpack_monthly(archives)
    versions = _versions_table(pieces)
    existing_versions = (
        versions.read(collect_partition_values(blocks, "ym"))
        if versions.partitions()
        else None
    )
    statuses = materialize(resolve_archive_statuses(blocks, existing_versions))
    landed = statuses.filter(col("status") == LANDED)
    versions.append(landed.select("ym", "stem", "modified_at", "archive_path"))
    pieces.replace(landed.select("ym", "stem"), get_lines_to_land(blocks, statuses))
    return statuses


def land_unvalidated(
    archives: DataFrame, pieces: PartitionedTable, member_pattern: str = ONTIME_MEMBER
) -> DataFrame:
    """Overwrite whole month partitions, skipping validation for speed, and return the table's lines."""
    return land_blocks_unvalidated(unpack_monthly(archives, member_pattern), pieces)


def land_blocks_unvalidated(blocks: DataFrame, pieces: PartitionedTable) -> DataFrame:
    """Like :func:`land_unvalidated`, but for archives that are already unpacked."""
    lines = extract_unvalidated_lines(blocks)
    versions = _versions_table(pieces)
    pieces.recover()
    pieces.overwrite_partitions(lines)
    if versions.partitions():
        versions.overwrite_partitions(
            versions.read([]), collect_partition_values(lines, "ym")
        )
    return pieces.read().filter(col("line_no").isNotNull())


def upsert_and_summarize(archives: DataFrame, pieces: PartitionedTable) -> DataFrame:
    """Run :func:`land_pieces` and return each stem's outcome (added, replaced or kept) and size."""
    pieces.recover()
    counts_before = materialize(
        _compute_piece_sizes(pieces.read()).select(
            "stem", col("rows").alias("rows_before")
        )
    )
    statuses = land_pieces(archives, pieces)
    landed = statuses.filter(col("status") == LANDED).select("stem", "status")
    outcome = (
        when(isnull("status"), "kept")
        .when(isnull("rows_before"), "added")
        .otherwise("replaced")
    )
    return (
        _compute_piece_sizes(pieces.read())
        .join(counts_before, "stem", "left")
        .join(landed, "stem", "left")
        .select(
            "stem",
            path_month(col("stem")).alias("ym"),
            outcome.alias("outcome"),
            coalesce("rows_before", lit(0)).alias("rows_before"),
            col("rows").alias("rows_after"),
            col("chars").alias("chars_after"),
        )
    )


def _versions_table(pieces: PartitionedTable) -> PartitionedTable:
    return PartitionedTable(
        pieces.spark, f"{pieces.folder}/_versions", VERSION_SCHEMA, "ym"
    )


def _compute_piece_sizes(lines: DataFrame) -> DataFrame:
    line = col("line_text")
    length = when(is_flight_row(line), F.length(line))
    return lines.groupBy("stem").agg(
        count(length).alias("rows"), coalesce(F.sum(length), lit(0)).alias("chars")
    )
