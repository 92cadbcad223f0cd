"""Audits of landed lines: duplicates, revisions, data drift and source reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    posexplode,
    struct,
    when,
    zip_with,
)

from flightloom.functions.months import month_of, path_month, path_stem
from flightloom.functions.text import (
    empty_to_null,
    is_dated_flight_row,
    is_flight_row,
    parse_number,
    split_fields,
)
from flightloom.layout import FLIGHT_FIELDS, FLIGHT_KEY
from flightloom.operators.archives import (
    LANDED,
    resolve_archive_statuses,
    get_lines_to_land,
    unpack,
)
from flightloom.operators.flights import with_fields
from flightloom.operators.latest import latest_per_key
from flightloom.operators.partitioning import broadcast_if_small

# Sort order for deduplication: the last line for each flight is kept.
LINE_ORDER = ("file_path", "line_no")


def deduplicate_flight_lines(lines: DataFrame) -> DataFrame:
    """Return the last line for each flight, with its total (``copies``) and distinct (``variants``) line counts.

    Both steps use partial aggregation before the shuffle, so they scale to any number of duplicates
    or variants per flight.
    """
    variants = (
        lines.filter(is_dated_flight_row(col("line_text")))
        .groupBy("line_text")
        .agg(count("*").alias("copies"), F.max(struct(*LINE_ORDER)).alias("last"))
    )
    flights = (
        _with_flight_key(variants)
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.max(struct("last.file_path", "last.line_no", "line_text")).alias("kept"),
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
        )
    )
    return flights.select(*FLIGHT_KEY, "kept.*", "copies", "variants")


def reconcile_flights(flights: DataFrame, lines: DataFrame) -> DataFrame:
    """Count source-only, landed-only and matched flights, and arrival delay mismatches, per month and carrier."""
    keyed_lines = _with_flight_key(
        lines.filter(is_dated_flight_row(col("line_text"))), "arr_delay"
    )
    landed = latest_per_key(keyed_lines, FLIGHT_KEY, LINE_ORDER).select(
        *FLIGHT_KEY,
        parse_number(col("arr_delay")).alias("landed_delay"),
        lit(True).alias("is_landed"),
    )
    reported = flights.select(*FLIGHT_KEY, "arr_delay", lit(True).alias("is_reported"))
    in_both = col("is_landed") & col("is_reported")
    return (
        reported.join(landed, list(FLIGHT_KEY), "full")
        .groupBy(month_of(col("fl_date")).alias("ym"), "unique_carrier")
        .agg(
            count_if(col("is_landed").isNull()).alias("source_only"),
            count_if(col("is_reported").isNull()).alias("landed_only"),
            count_if(in_both).alias("in_both"),
            count_if(in_both & ~col("landed_delay").eqNullSafe(col("arr_delay"))).alias(
                "delay_differs"
            ),
        )
    )


def find_pending_revisions(lines: DataFrame, archives: DataFrame) -> DataFrame:
    """Return the flights that ingesting ``archives`` would add, remove or update in already landed pieces."""
    line = col("line_text")
    landed_stems = (
        lines.select("file_path")
        .distinct()
        .select(path_stem(col("file_path")).alias("stem"))
    )
    blocks = unpack(archives).join(
        broadcast_if_small(landed_stems), "stem", "left_semi"
    )
    revisions = broadcast_if_small(
        resolve_archive_statuses(blocks).filter(col("status") == LANDED)
    )
    existing_lines = lines.withColumn("stem", path_stem(col("file_path"))).join(
        revisions, "stem", "left_semi"
    )
    incoming_lines = get_lines_to_land(blocks, revisions)
    join_keys = ["stem", *FLIGHT_KEY]

    def get_latest_lines(
        df: DataFrame, order_cols: tuple[str, ...], output_col: str
    ) -> DataFrame:
        keyed_lines = with_fields(
            df.filter(is_flight_row(line)), FLIGHT_KEY, keep_empty=True
        )
        return latest_per_key(keyed_lines, join_keys, order_cols).select(
            *join_keys, line.alias(output_col)
        )

    old_line = col("old_line")
    new_line = col("new_line")
    change_kind = (
        when(old_line.isNull(), "added")
        .when(new_line.isNull(), "withdrawn")
        .otherwise("changed")
    )
    return (
        get_latest_lines(existing_lines, LINE_ORDER, "old_line")
        .join(
            get_latest_lines(incoming_lines, ("line_no",), "new_line"),
            join_keys,
            "full",
        )
        .filter(~old_line.eqNullSafe(new_line))
        .select(
            *join_keys,
            change_kind.alias("change_kind"),
            when(change_kind == "changed", _differing_fields(old_line, new_line)).alias(
                "changed_fields"
            ),
            old_line,
            new_line,
        )
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Profile each field per landed month: row, empty and distinct counts, min/max text and max length.

    Values are pre-aggregated to limit skew, so a dominant value shuffles only one row per task.
    """
    line = col("line_text")
    value = empty_to_null(col("value"))
    return (
        lines.filter(is_flight_row(line))
        .select(coalesce(path_month(col("file_path")), lit("none")).alias("ym"), line)
        .select("ym", posexplode(split_fields(line)).alias("position", "value"))
        .groupBy("ym", "position", "value")
        .count()
        .groupBy("ym", lit(list(FLIGHT_FIELDS))[col("position")].alias("field_name"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(value.isNull(), col("count")).otherwise(0)).alias("empty_count"),
            count(value).alias("distinct_count"),
            F.min(value).alias("min_text"),
            F.max(value).alias("max_text"),
            F.max(length(value)).alias("max_length"),
        )
    )


def _with_flight_key(dated_lines: DataFrame, *extra_fields: str) -> DataFrame:
    keyed_lines = with_fields(
        dated_lines, [*FLIGHT_KEY, *extra_fields], keep_empty=True
    )
    return keyed_lines.withColumn("fl_date", col("fl_date").try_cast("date"))


def _differing_fields(old_line: Column, new_line: Column) -> Column:
    diff_flags = zip_with(
        split_fields(old_line), split_fields(new_line), lambda old, new: old != new
    )
    return array_join(
        zip_with(
            diff_flags, lit(list(FLIGHT_FIELDS)), lambda flag, name: when(flag, name)
        ),
        ",",
    )
