"""Latency and completeness audits for the live event feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, when

from flightloom.functions.instants import MINUTE, elapsed_micros, utc_date, whole_units
from flightloom.layout import ARRIVED, DEPARTED, FLIGHT_KEY
from flightloom.operators.histograms import (
    with_cumulative_counts,
    histogram,
    percentile,
)


def compute_message_lag(feed: DataFrame) -> DataFrame:
    """Compute percentiles of event-to-receipt lag, in whole minutes, per UTC day and event type.

    These show how long live metrics take to stabilize and how many late messages a watermark would drop.
    """
    keys = ["event_day", "event"]
    messages = feed.select(
        "message_id", "event", "notify_time", "received_at"
    ).distinct()
    lag_minutes = whole_units(
        elapsed_micros(col("notify_time"), col("received_at")), MINUTE
    )
    lag_histogram = histogram(
        messages.withColumn("event_day", utc_date(col("notify_time"))),
        keys,
        lag_minutes,
    )
    return (
        with_cumulative_counts(lag_histogram, keys)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("messages"),
            *(
                percentile(percent).alias(f"p{percent}_minutes")
                for percent in (50, 90, 99)
            ),
            F.max("value").alias("max_minutes"),
        )
    )


def count_missing_events(feed: DataFrame) -> DataFrame:
    """Count complete, departure-only and arrival-only flights, and those with republished events, per date and carrier."""

    def is_republished(event: str) -> Column:
        message_id = when(col("event") == event, col("message_id"))
        return F.min(message_id) < F.max(message_id)

    departed = col(DEPARTED)
    arrived = col(ARRIVED)
    return (
        feed.filter(col("event").isin(DEPARTED, ARRIVED))
        .groupBy(*FLIGHT_KEY)
        .agg(
            *(
                bool_or(col("event") == event).alias(event)
                for event in (DEPARTED, ARRIVED)
            ),
            (is_republished(DEPARTED) | is_republished(ARRIVED)).alias("republished"),
        )
        .groupBy("fl_date", "unique_carrier")
        .agg(
            count_if(departed & arrived).alias("complete"),
            count_if(~arrived).alias("departure_only"),
            count_if(~departed).alias("arrival_only"),
            count_if("republished").alias("republished"),
        )
    )
