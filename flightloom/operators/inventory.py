"""Summarize monthly data coverage from a listing of landed files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from flightloom.functions.months import month_of, month_start, months_later, path_month

# Path prefix of landed flight files within the store.
RAW_PREFIX = "flights/raw/"


def filter_by_prefix(listing: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """Return the files whose path starts with ``prefix``."""
    return listing.filter(col("file_path").startswith(prefix))


def get_monthly_files(files: DataFrame) -> DataFrame:
    """Return the files with ``csv`` in their path and a month in their name, adding that month as ``ym``."""
    path = col("file_path")
    return (
        files.filter(path.contains("csv"))
        .withColumn("ym", path_month(path))
        .filter(col("ym").isNotNull())
    )


def get_month_range(files: DataFrame) -> DataFrame:
    """Return one row with ``first_ym``, ``latest_ym`` and ``next_ym``, all null if no files have landed."""
    month_range = get_monthly_files(files).agg(
        F.min("ym").alias("first_ym"), F.max("ym").alias("latest_ym")
    )
    return month_range.withColumn("next_ym", months_later(col("latest_ym")))


def build_month_inventory(files: DataFrame) -> DataFrame:
    """Label each month from the first landed to the next expected as ``landed``, ``missing`` or ``next``."""
    month_starts = sequence(
        month_start(col("first_ym")),
        month_start(col("next_ym")),
        expr("INTERVAL 1 MONTH"),
    )
    calendar = (
        get_month_range(files)
        .select("next_ym", explode(month_starts).alias("first_day"))
        .withColumn("ym", month_of(col("first_day")))
    )
    monthly_stats = (
        get_monthly_files(files)
        .groupBy("ym")
        .agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("modified_at").alias("last_modified"),
        )
    )
    status = (
        when(col("ym") == col("next_ym"), "next")
        .when(col("file_count") > 0, "landed")
        .otherwise("missing")
    )
    return calendar.join(monthly_stats, "ym", "left").select(
        "ym",
        status.alias("status"),
        coalesce("file_count", lit(0)).alias("file_count"),
        coalesce("total_bytes", lit(0)).alias("total_bytes"),
        "last_modified",
    )
