"""Repair and revalidate quarantined lines whose errors have an unambiguous fix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, lpad, transform, when

from flightloom.functions.text import clean_line, has_flight_field_count, split_fields
from flightloom.layout import CLOCKS, FLIGHT_FIELDS
from flightloom.operators.flights import validate_lines
from flightloom.sinks.tables import replace_table

RECOVERED = "recovered"
QUARANTINED = "quarantined"


def pad_clocks(line: Column) -> Column:
    """Zero-pad the ``HHmm`` time fields of a line, if it has the expected field count."""
    positions = [FLIGHT_FIELDS.index(name) for name in CLOCKS]

    def pad_field(field: Column, position: Column) -> Column:
        needs_padding = position.isin(positions) & field.rlike(r"\A[0-9]{1,3}\z")
        return when(needs_padding, lpad(field, 4, "0")).otherwise(field)

    return when(
        has_flight_field_count(line),
        array_join(transform(split_fields(line), pad_field), ","),
    ).otherwise(line)


def repair_lines(rejected: DataFrame, airports: DataFrame) -> DataFrame:
    """Clean, pad and revalidate rejected lines, excluding headers. ``final_reason`` is null if a line is now valid."""
    line = col("line_text")
    repaired = (
        rejected.filter(col("reason") != "header")
        .withColumnRenamed("reason", "first_reason")
        .withColumn("line_text", clean_line(line))
        .withColumn("line_text", pad_clocks(line))
    )
    return validate_lines(repaired, airports).select(
        "file_path",
        "line_no",
        "first_reason",
        line.alias("repaired_text"),
        col("reason").alias("final_reason"),
    )


def retry_quarantine(
    rejected: DataFrame, airports: DataFrame, folder: str
) -> DataFrame:
    """Write repaired lines to the ``outcome=recovered`` or ``outcome=quarantined`` partition, and read both back."""
    outcome = when(col("final_reason").isNull(), RECOVERED).otherwise(QUARANTINED)
    retried = repair_lines(rejected, airports).withColumn("outcome", outcome)
    return replace_table(retried, folder, "outcome").drop("outcome")
