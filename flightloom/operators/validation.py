"""Validate that flight files have the expected header and at least one line after it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from flightloom.functions.text import is_exact_header, is_flight_row

OK = "ok"
UNEXPECTED_FORMAT = "unexpected_format"
DATA_UNAVAILABLE = "data_unavailable"


def summarize_files(
    lines: DataFrame, file_columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``has_header``, ``line_count``, ``flight_rows`` and any ``extra_aggs`` for each file.

    Only counts and line numbers are shuffled, a few per file and task.
    """
    line = col("line_text")
    line_no = col("line_no")
    return lines.groupBy(*file_columns).agg(
        (F.min(when(is_exact_header(line), line_no)) == F.min(line_no)).alias(
            "has_header"
        ),
        count(line_no).alias("line_count"),
        count_if(is_flight_row(line)).alias("flight_rows"),
        *extra_aggs,
    )


def content_status() -> Column:
    """Return the validation status for a row of :func:`summarize_files`.

    A header-only file is not an error: the publisher uses it to signal that a month is not available yet.
    """
    return (
        when(~col("has_header").eqNullSafe(True), UNEXPECTED_FORMAT)
        .when(col("line_count") < 2, DATA_UNAVAILABLE)
        .otherwise(OK)
    )


def validate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``(file_path, status, line_count, flight_rows)`` for each listed ``.csv`` file.

    The file listing is the left side of the join so that zero-byte files, which have no lines, are included.
    """
    return (
        files.filter(col("file_path").endswith(".csv"))
        .join(summarize_files(lines, ["file_path"]), "file_path", "left")
        .select(
            "file_path",
            content_status().alias("status"),
            coalesce("line_count", lit(0)).alias("line_count"),
            coalesce("flight_rows", lit(0)).alias("flight_rows"),
        )
    )
