"""Deduplicate records that are delivered more than once, keeping the latest version per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from flightloom.layout import ARRIVED, FLIGHT_KEY


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with the row number in ``place``.

    Spark applies a row number limit both before and after the shuffle, so each task shuffles
    at most ``n`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``version_cols`` values for each key."""
    return top_n_per_key(df, keys, [desc(name) for name in version_cols], 1).drop(
        "place"
    )


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the most recently issued report for each flight, breaking ties by highest ID."""
    return latest_per_key(reports, FLIGHT_KEY, ["reported_at", "report_id"])


def get_latest_arrivals(feed: DataFrame) -> DataFrame:
    """Return the most recently received arrival message for each flight, breaking ties by highest ID."""
    return latest_per_key(
        feed.filter(col("event") == ARRIVED), FLIGHT_KEY, ["received_at", "message_id"]
    )
