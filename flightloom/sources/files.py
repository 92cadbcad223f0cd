"""Readers for text files, archives and file listings, from raw files or the equivalent Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from flightloom.operators.partitioning import broadcast_if_small
from flightloom.sources.listing import walk
from flightloom.sources.tables import (
    AIRPORT_LINES,
    FLIGHT_ARCHIVES,
    FLIGHT_LINES,
    LANDED_FILES,
    ZONE_VERTICES,
    get_batch_limit_options,
    is_table_path,
)
from flightloom.workspace import materialize

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
INBOX_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.[zZ][iI][pP]"}


def read_flight_lines(
    spark: SparkSession, path: str, numbered: bool = False
) -> DataFrame:
    """Read ``(file_path, line_no, line_text)`` from a line table, or from a text file, folder or glob.

    Text files (plain or gzip) have no line numbers, and computing them requires materializing the
    text. For text input, ``line_no`` is therefore null unless ``numbered`` is set.
    """
    if is_table_path(path):
        return spark.read.schema(FLIGHT_LINES.schema).parquet(path)
    text_df = (
        spark.read.schema("line_text string")
        .option("recursiveFileLookup", "true")
        .text(path)
    )
    return (
        _number_lines(text_df)
        if numbered
        else as_unnumbered_lines(text_df).select("file_path", "line_no", "line_text")
    )


def as_unnumbered_lines(text_df: DataFrame) -> DataFrame:
    """Add ``file_path`` and a null ``line_no`` to a scan of text files."""
    return text_df.select(
        "*", input_file_path(), lit(None).cast("bigint").alias("line_no")
    )


def _number_lines(text_df: DataFrame) -> DataFrame:
    """Number the lines of each file from 1, regardless of how many tasks read it.

    Lines within a split get consecutive IDs, so one offset per split converts IDs to line numbers.
    The scan is materialized because a second scan might be split differently.
    """
    split_keys = ["file_path", "file_block_start"]
    lines = materialize(
        text_df.select(
            input_file_path(),
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("scan_id"),
            "line_text",
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("scan_id").alias("last_id"))
        .select(*split_keys, (cumulative_lines - col("last_id")).alias("offset"))
    )
    return lines.join(broadcast_if_small(offsets), split_keys).select(
        "file_path", (col("scan_id") + col("offset")).alias("line_no"), "line_text"
    )


def read_airport_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(line_no, line_text)`` from the airport CSV file (plain or gzip) or a line table."""
    if is_table_path(path):
        return spark.read.schema(AIRPORT_LINES.schema).parquet(path)
    return read_flight_lines(spark, path, numbered=True).drop("file_path")


def read_zone_vertices(spark: SparkSession, path: str) -> DataFrame:
    """Read the time zone boundary vertices from Parquet."""
    return spark.read.schema(ZONE_VERTICES.schema).parquet(path)


def read_zone_list(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(airport_id, tz)`` from a Parquet table or a CSV file with those columns in its header."""
    zones = (
        spark.read.parquet(path)
        if is_table_path(path)
        else spark.read.csv(path, header=True)
    )
    return zones.select(col("airport_id").cast("string"), "tz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(archive_path, modified_at, zip_bytes)`` from an archive table or a folder of ``*.zip`` files.

    The extension is case-insensitive. Failed downloads often leave zero-byte files, which Spark's
    reader skips, so they are added from a file listing.
    """
    if is_table_path(path):
        return spark.read.schema(FLIGHT_ARCHIVES.schema).parquet(path)
    files = spark.read.format("binaryFile").options(**INBOX_OPTIONS).load(path)
    return _as_archives(files).union(list_zero_byte_archives(spark, path))


def list_zero_byte_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the empty ``*.zip`` files under a folder, using the archive table schema."""
    empty_files = walk(spark, folder).filter(
        (col("size_bytes") == 0) & lower("file_path").endswith(".zip")
    )
    return empty_files.select(
        col("file_path").alias("archive_path"),
        "modified_at",
        lit(b"").alias("zip_bytes"),
    )


def stream_archives(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream the ``*.zip`` files under a folder, excluding zero-byte files. Each path is read once."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    return _as_archives(
        reader.options(
            **INBOX_OPTIONS, **(options or get_batch_limit_options(spark))
        ).load(folder)
    )


def _as_archives(files: DataFrame) -> DataFrame:
    # Filters on the metadata path are pushed down to the file listing, so files for other months are never opened.
    return files.select(
        input_file_path().alias("archive_path"),
        col("modificationTime").alias("modified_at"),
        col("content").alias("zip_bytes"),
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file_path, size_bytes, modified_at)`` from a listing table, or for all files under a folder."""
    if is_table_path(path):
        return spark.read.schema(LANDED_FILES.schema).parquet(path)
    return walk(spark, path)


def input_file_path() -> Column:
    """Return the decoded file path that readers accept. Spark reports escaped URIs with either ``:/`` or ``:///``."""
    normalized_uri = replace("_metadata.file_path", lit(":///"), lit(":/"))
    return url_decode(replace(normalized_uri, lit("+"), lit("%2B"))).alias("file_path")
