"""Validate inbox archives and extract the lines to land.

Each month is delivered as multiple archives. An archive is identified by its path stem and may be
redelivered under a different directory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    nullif,
    pmod,
    substring_index,
    when,
)

from flightloom.functions.months import path_month, path_stem
from flightloom.functions.text import (
    clean_line,
    clean_line_lightly,
    evaluate_once,
    is_flight_row,
    trim_white_space,
)
from flightloom.layout import HEADER
from flightloom.operators.latest import latest_per_key
from flightloom.operators.partitioning import broadcast_if_small, spread
from flightloom.operators.validation import (
    DATA_UNAVAILABLE,
    OK,
    UNEXPECTED_FORMAT,
    content_status,
    summarize_files,
)
from flightloom.sources.zips import split_lines, unzip_blocks
from flightloom.workspace import materialize

NO_MONTH = "no_month"
UNREADABLE = "unreadable"
SUPERSEDED = "superseded"
LANDED = "landed"
STATUSES = (
    NO_MONTH,
    UNREADABLE,
    UNEXPECTED_FORMAT,
    DATA_UNAVAILABLE,
    SUPERSEDED,
    LANDED,
)

STATUS_SCHEMA = """archive_path string, modified_at timestamp, stem string, ym string,
    status string, problem string, rows_landed bigint, rows_dropped bigint"""

# The publisher's file name pattern for the archive member that contains the flights.
ONTIME_MEMBER = "*ONTIME.csv"

# Each month's blocks are hashed into this many buckets, which adaptive execution splits or coalesces by size.
BUCKETS_PER_MONTH = 8


def unpack(
    archives: DataFrame, member_pattern: str = "*", marked: bool = False
) -> DataFrame:
    """Decompress archives into text blocks with ``stem`` and ``ym``, the input to the rest of this module.

    Blocks are shuffled so that each task handles few months and large archives span many tasks. They
    are then checkpointed so that the landed data matches what was validated, even if the inbox changes.
    """
    path = col("archive_path")
    blocks = unzip_blocks(spread(archives), member_pattern, marked=marked).withColumns(
        {
            "stem": path_stem(path),
            "ym": path_month(path),
            "lane": pmod(F.hash(path, "first_line_no"), lit(BUCKETS_PER_MONTH)),
        }
    )
    return materialize(blocks.hint("rebalance", "ym", "lane").drop("lane"))


def unpack_monthly(archives: DataFrame, member_pattern: str = "*") -> DataFrame:
    """Like :func:`unpack`, but archives with no month, which cannot land, keep a row and are not decompressed."""
    content = when(
        path_month(col("archive_path")).isNotNull(), col("zip_bytes")
    ).otherwise(b"")
    return unpack(archives.withColumn("zip_bytes", content), member_pattern)


def resolve_archive_statuses(
    blocks: DataFrame, previously_landed: DataFrame | None = None
) -> DataFrame:
    """Determine the final status of each archive before any of its data is written.

    ``status`` is the first match among ``no_month``, ``unreadable``, ``unexpected_format``,
    ``data_unavailable``, ``superseded`` and ``landed``. ``problem`` holds the read error or the
    unexpected header. Only the latest valid archive per stem is landed, so a bad download never
    replaces a good one. Archives from earlier runs, given in ``previously_landed``, are included
    when selecting the latest.

    ``rows_landed`` counts the flight rows of a landed archive, and ``rows_dropped`` counts its
    remaining lines, excluding the header.
    """
    validated = materialize(validate_archives(blocks))
    is_valid = col("status") == OK
    version_key = ["stem", "modified_at", "archive_path"]
    candidates = validated.filter(is_valid).select(version_key)
    if previously_landed is not None:
        candidates = candidates.union(
            previously_landed.join(candidates, "stem", "left_semi").select(version_key)
        )
    should_land = is_valid & col("is_newest").isNotNull()
    return validated.join(
        get_latest_per_stem(candidates).withColumn("is_newest", lit(True)),
        version_key,
        "left",
    ).select(
        "archive_path",
        "modified_at",
        "stem",
        "ym",
        when(should_land, LANDED)
        .when(is_valid, SUPERSEDED)
        .otherwise(col("status"))
        .alias("status"),
        "problem",
        when(should_land, col("flight_rows")).otherwise(0).alias("rows_landed"),
        when(should_land, col("other_lines")).otherwise(0).alias("rows_dropped"),
    )


def get_lines_to_land(blocks: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return ``(ym, stem, line_no, line_text)`` for the header and flight rows of archives marked as landed."""
    return (
        extract_cleaned_lines(
            _filter_to_archives(blocks, statuses.filter(col("status") == LANDED))
        )
        .filter((col("line_no") == 1) | is_flight_row(col("line_text")))
        .select("ym", "stem", "line_no", "line_text")
    )


def select_unvalidated_archives(blocks: DataFrame) -> DataFrame:
    """Select the latest readable archive per stem for the quick ingest."""
    eligible_blocks = blocks.filter(col("ym").isNotNull() & col("problem").isNull())
    return get_latest_per_stem(
        eligible_blocks.select("archive_path", "modified_at", "stem", "ym")
    )


def extract_unvalidated_lines(blocks: DataFrame) -> DataFrame:
    """Return lightly cleaned ``(ym, stem, line_no, line_text)`` rows for :func:`select_unvalidated_archives`.

    No validation is applied. An empty archive member produces one row with a null ``line_no``.
    """
    lines = split_lines(
        _filter_to_archives(blocks, select_unvalidated_archives(blocks))
    )
    return lines.select(
        "ym", "stem", "line_no", clean_line_lightly(col("line_text")).alias("line_text")
    )


def extract_archive_lines(blocks: DataFrame) -> DataFrame:
    """Return the raw ``(archive_path, member_name, line_no, line_text)`` rows of every readable archive."""
    lines = split_lines(blocks.filter(col("text").isNotNull()))
    return lines.select("archive_path", "member_name", "line_no", "line_text")


def get_unreadable_archives(blocks: DataFrame) -> DataFrame:
    """Return ``(archive_path, problem)`` for the unreadable archives that :func:`extract_archive_lines` skips."""
    return blocks.filter(col("problem").isNotNull()).select("archive_path", "problem")


def extract_cleaned_lines(blocks: DataFrame) -> DataFrame:
    """Split blocks into numbered lines, removing quotes, trailing commas and trailing whitespace."""
    return split_lines(blocks).withColumn(
        "line_text", evaluate_once(clean_line(col("line_text")))
    )


def first_cleaned_line() -> Column:
    """Return the cleaned first line for an archive's first block, and null for its other blocks."""
    return when(col("first_line_no") == 1, clean_line(substring_index("text", "\n", 1)))


def validate_archives(blocks: DataFrame) -> DataFrame:
    """Validate each archive independently, returning its ``status``, line counts and any unexpected ``found_header``.

    The header is a grouping key in the first aggregation because aggregating strings would sort all lines.
    """
    archive_cols = ["archive_path", "modified_at", "stem", "ym", "problem"]
    blocks_with_header = blocks.withColumn(
        "found_header", nullif(trim_white_space(first_cleaned_line()), lit(HEADER))
    )
    other_line_count = count_if(
        ~is_flight_row(col("line_text")) & (col("line_no") > 1)
    ).alias("other_lines")
    summaries = (
        summarize_files(
            extract_cleaned_lines(blocks_with_header),
            [*archive_cols, "found_header"],
            other_line_count,
        )
        .groupBy(*archive_cols)
        .agg(
            *(F.max(name).alias(name) for name in ("found_header", "has_header")),
            *(
                F.sum(name).alias(name)
                for name in ("line_count", "flight_rows", "other_lines")
            ),
        )
    )
    status = (
        when(col("ym").isNull(), NO_MONTH)
        .when(col("problem").isNotNull(), UNREADABLE)
        .otherwise(content_status())
    )
    header_error = coalesce(
        concat(lit("found the header "), "found_header"), lit("found no line")
    )
    problem = when(status == UNREADABLE, col("problem")).when(
        status == UNEXPECTED_FORMAT, header_error
    )
    return summaries.withColumns({"status": status, "problem": problem})


def get_latest_per_stem(archives: DataFrame) -> DataFrame:
    """Return the most recently fetched archive per stem, breaking ties by greatest path."""
    return latest_per_key(archives, ["stem"], ["modified_at", "archive_path"])


def _filter_to_archives(blocks: DataFrame, archives: DataFrame) -> DataFrame:
    return blocks.join(
        broadcast_if_small(archives.select("archive_path")), "archive_path", "left_semi"
    )
