"""Ingest audits: diagnose rejected headers and compare the quick ingest with the validated ingest."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    col,
    count_if,
    greatest,
    lit,
    regexp_replace,
    rtrim,
    size,
    translate,
    when,
)

from flightloom.functions.text import is_flight_row, split_fields, trim_white_space
from flightloom.layout import HEADER, HEADER_NAMES
from flightloom.operators.archives import (
    LANDED,
    ONTIME_MEMBER,
    resolve_archive_statuses,
    validate_archives,
    get_lines_to_land,
    select_unvalidated_archives,
    unpack_monthly,
)
from flightloom.operators.latest import top_n_per_key
from flightloom.operators.partitioning import broadcast_if_small
from flightloom.operators.validation import UNEXPECTED_FORMAT, validate_files
from flightloom.plans.pieces import land_blocks_unvalidated
from flightloom.sinks.tables import PartitionedTable
from flightloom.workspace import materialize

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def diagnose_rejected_headers(
    archives: DataFrame, files: DataFrame, lines: DataFrame
) -> DataFrame:
    """Run :func:`diagnose_headers` on every archive and landed file rejected for an unexpected format."""
    is_rejected = col("status") == UNEXPECTED_FORMAT
    inbox = validate_archives(unpack_monthly(archives)).filter(is_rejected)
    rejected_paths = broadcast_if_small(
        validate_files(files, lines).filter(is_rejected).select("file_path")
    )
    first_lines = top_n_per_key(
        lines.join(rejected_paths, "file_path", "left_semi"),
        ["file_path"],
        ["line_no"],
        1,
    )
    # Zero-byte files have no lines, so union in the paths to keep them in the result.
    landed = first_lines.unionByName(rejected_paths, allowMissingColumns=True).groupBy(
        "file_path"
    )
    landed = landed.agg(trim_white_space(F.max("line_text")).alias("found_header"))
    return diagnose_headers(
        inbox.select(
            lit("inbox").alias("source"),
            col("archive_path").alias("path"),
            "found_header",
        ).union(landed.select(lit("landed"), "file_path", "found_header"))
    )


def diagnose_headers(headers: DataFrame) -> DataFrame:
    """Compare each ``found_header`` with the expected header and report missing and extra column names.

    ``problem`` is the first matching category: ``empty``, ``byte_order_mark``, ``spelling`` (only case, quotes
    or trailing commas differ), ``reordered``, ``no_header`` or ``columns_differ``.
    """
    actual = col("found_header")
    expected = lit(HEADER_NAMES)
    names = when(
        actual != "", split_fields(regexp_replace(actual, rf"\A{BYTE_ORDER_MARK}", ""))
    ).otherwise(array())
    missing = array_except(expected, names)
    extra = F.filter(names, lambda name: ~array_contains(expected, name))
    normalized = rtrim(
        translate(actual, ascii_lowercase + '"', ascii_uppercase), lit(",")
    )
    problem = (
        when(size(names) == 0, "empty")
        .when(actual.startswith(BYTE_ORDER_MARK), "byte_order_mark")
        .when(normalized == HEADER, "spelling")
        .when((size(names) == len(HEADER_NAMES)) & (size(missing) == 0), "reordered")
        .when(size(missing) == len(HEADER_NAMES), "no_header")
        .otherwise("columns_differ")
    )
    return headers.select(
        "source",
        "path",
        problem.alias("problem"),
        actual,
        array_join(missing, ",").alias("missing_names"),
        array_join(extra, ",").alias("extra_names"),
    )


def compare_ingests(archives: DataFrame, quick_landing: PartitionedTable) -> DataFrame:
    """Run the quick ingest into an empty table, then count the flight rows per piece landed by only one ingest.

    Rows are matched one-to-one on exact text. Both sides are counted in one aggregation to avoid a row-level join.
    """
    quick_blocks = unpack_monthly(archives, ONTIME_MEMBER)
    validated_blocks = unpack_monthly(archives)
    statuses = materialize(resolve_archive_statuses(validated_blocks))
    lines_by_side = {
        "quick": land_blocks_unvalidated(quick_blocks, quick_landing),
        "checked": get_lines_to_land(validated_blocks, statuses),
    }
    quick_rows, validated_rows = (
        lines.filter(is_flight_row(col("line_text"))).select(
            "stem", "line_text", lit(side).alias("side")
        )
        for side, lines in lines_by_side.items()
    )
    count_diff = col("quick") - col("checked")
    counts = (
        quick_rows.union(validated_rows)
        .groupBy("stem", "line_text")
        .agg(*(count_if(col("side") == side).alias(side) for side in lines_by_side))
        .groupBy("stem")
        .agg(
            *(F.sum(side).alias(f"{side}_rows") for side in lines_by_side),
            F.sum(greatest(count_diff, lit(0))).alias("only_quick"),
            F.sum(greatest(-count_diff, lit(0))).alias("only_checked"),
        )
    )
    join_keys = ["stem", "ym"]
    quick_archives = select_unvalidated_archives(quick_blocks).select(
        *join_keys, col("archive_path").alias("quick_archive")
    )
    landed = statuses.filter(col("status") == LANDED).select(
        *join_keys, col("archive_path").alias("checked_archive")
    )
    return (
        quick_archives.join(landed, join_keys, "full")
        .join(counts, "stem", "left")
        .fillna(0)
    )
