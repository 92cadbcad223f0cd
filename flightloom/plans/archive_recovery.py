"""Recover archives that ingestion rejected only because of their encoding, member order or columns."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    create_map,
    get,
    lit,
    nvl,
    size,
    struct,
    transform,
    when,
)

from flightloom.functions.text import evaluate_once, split_fields, trim_white_space
from flightloom.layout import HEADER_NAMES
from flightloom.operators.archives import (
    LANDED,
    ONTIME_MEMBER,
    UNREADABLE,
    resolve_archive_statuses,
    extract_cleaned_lines,
    first_cleaned_line,
    get_latest_per_stem,
    unpack,
    unpack_monthly,
)
from flightloom.operators.partitioning import broadcast_if_small
from flightloom.operators.validation import UNEXPECTED_FORMAT
from flightloom.sinks.tables import replace_table
from flightloom.sources.files import read_archives
from flightloom.workspace import materialize

# Maps alternative column names used by the publisher to their canonical names.
COLUMN_ALIASES = {"FLIGHT_NO": "FL_NUM"}


@dataclass(frozen=True)
class RecoveryResult:
    """The outputs of a recovery run, read back from the staging folder.

    ``report`` has one row per attempted archive. Its ``outcome`` is ``recovered``, ``superseded`` or
    ``refused``, the last with a reason in ``problem``. ``rows_dropped`` counts the non-flight lines.
    """

    current: DataFrame
    superseded: DataFrame
    report: DataFrame


def recover_archives(
    spark: SparkSession,
    inbox: str,
    staging_folder: str,
    aliases: Mapping[str, str] = COLUMN_ALIASES,
) -> RecoveryResult:
    """Stage flights from rejected archives by month in the standard layout, overwriting earlier staged data.

    An archive is recoverable if its on-time member is UTF-8 or UTF-16 with a BOM, and its header has each of
    the 27 columns exactly once. Its lines go to ``superseded`` if a newer archive with the same stem is landed
    or recovered, and otherwise to ``current``. Neither the inbox nor the landing zone is modified.
    """
    archives = read_archives(spark, inbox)
    statuses = materialize(resolve_archive_statuses(unpack_monthly(archives)))
    rejected_paths = statuses.filter(
        col("status").isin(UNREADABLE, UNEXPECTED_FORMAT)
    ).select("archive_path")
    blocks = unpack(
        archives.join(broadcast_if_small(rejected_paths), "archive_path", "left_semi"),
        ONTIME_MEMBER,
        marked=True,
    )
    assessments = materialize(
        _assess_recoverability(
            blocks, statuses.filter(col("status") == LANDED), aliases
        )
    )

    lines = _to_standard_layout(blocks, assessments)
    flights = lines.filter("is_flight")
    current, superseded = (
        replace_table(
            flights.filter(col("outcome") == outcome).select(
                "archive_path", "line_no", "ym", "line_text"
            ),
            f"{staging_folder}/{folder}",
            "ym",
        )
        for outcome, folder in (("recovered", "current"), ("superseded", "superseded"))
    )
    row_counts = lines.groupBy("archive_path").agg(
        count_if("is_flight").alias("rows_recovered"),
        count_if(~col("is_flight")).alias("rows_dropped"),
    )
    report = (
        assessments.select("archive_path", "ym", "outcome", "problem")
        .join(row_counts, "archive_path", "left")
        .fillna(0)
    )
    return RecoveryResult(
        current,
        superseded,
        replace_table(report, f"{staging_folder}/report", "outcome"),
    )


def _assess_recoverability(
    blocks: DataFrame, landed: DataFrame, aliases: Mapping[str, str]
) -> DataFrame:
    """Return each archive's ``outcome``, field count (``width``) and the positions of the 27 fields (``places``)."""
    alias_map = create_map(
        *(lit(name) for pair in aliases.items() for name in pair)
    ).cast("map<string, string>")
    column_names = transform(
        split_fields(trim_white_space(first_cleaned_line())),
        lambda name: nvl(alias_map[name], name),
    )
    missing_or_duplicate = F.filter(
        lit(HEADER_NAMES),
        lambda expected: size(F.filter("names", lambda name: name == expected)) != 1,
    )
    rejection_reason = coalesce(
        "problem",
        when(col("names").isNull(), "the member is empty"),
        when(
            size(missing_or_duplicate) > 0,
            concat(
                lit("not named exactly once: "), array_join(missing_or_duplicate, ",")
            ),
        ),
    )
    headers = materialize(
        blocks.filter(coalesce("first_line_no", lit(1)) == 1)
        .withColumn("names", column_names)
        .withColumn("problem", rejection_reason)
        .drop("text")
    )
    version_cols = ["stem", "modified_at", "archive_path"]
    candidates = (
        headers.filter(col("problem").isNull())
        .select(version_cols)
        .union(landed.select(version_cols))
    )
    outcome = when(col("problem").isNotNull(), "refused").when(
        col("is_newest"), "recovered"
    )
    return headers.join(
        get_latest_per_stem(candidates).withColumn("is_newest", lit(True)),
        version_cols,
        "left",
    ).select(
        "archive_path",
        "ym",
        outcome.otherwise("superseded").alias("outcome"),
        "problem",
        size("names").alias("width"),
        struct(
            *(
                array_position("names", name).cast("int").alias(name)
                for name in HEADER_NAMES
            )
        ).alias("places"),
    )


def _to_standard_layout(blocks: DataFrame, assessments: DataFrame) -> DataFrame:
    layouts = broadcast_if_small(
        assessments.filter(col("problem").isNull()).drop("ym", "problem")
    )
    ordered_fields = [get("fields", col("places")[name] - 1) for name in HEADER_NAMES]
    is_flight = (size("fields") == col("width")) & (
        ordered_fields[0] != HEADER_NAMES[0]
    )
    return (
        extract_cleaned_lines(blocks.join(layouts, "archive_path"))
        .filter(col("line_no") > 1)
        .withColumn("fields", evaluate_once(split_fields(col("line_text"))))
        .withColumns(
            {"line_text": concat_ws(",", *ordered_fields), "is_flight": is_flight}
        )
    )
