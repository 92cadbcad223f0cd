"""Fast metrics from bounded-size summaries, computed over all reports without deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from flightloom.functions.months import month_of
from flightloom.functions.text import aircraft_id
from flightloom.layout import LATE_THRESHOLD_MINUTES
from flightloom.operators.histograms import (
    with_cumulative_counts,
    histogram,
    percentile,
)

ALL_MONTHS = "ALL"

# 2^14 registers take at most about 8 KB and give a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def _explode_month_and_all_time() -> Column:
    return explode(array("ym", lit(ALL_MONTHS)))


def compute_delay_quantiles(reports: DataFrame) -> DataFrame:
    """Compute arrival delay quantiles per carrier, by month and over all time.

    Delays are whole minutes, so a histogram is as compact and mergeable as a quantile sketch,
    and it has no rank error.
    """
    keys = ["unique_carrier", "ym"]
    monthly_histogram = histogram(
        reports.withColumn("ym", month_of(col("fl_date"))), keys, col("arr_delay")
    )
    return (
        with_cumulative_counts(
            monthly_histogram.withColumn("ym", _explode_month_and_all_time()), keys
        )
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("report_count"),
            *(percentile(p).alias(f"p{p}") for p in (50, 90, 99)),
        )
    )


def build_aircraft_sketches(reports: DataFrame) -> DataFrame:
    """Build a persistable HyperLogLog ``sketch`` of aircraft IDs per origin and month."""
    return (
        reports.withColumns(
            {"ym": month_of(col("fl_date")), "aircraft": aircraft_id(col("tail_num"))}
        )
        .filter(col("aircraft").isNotNull())
        .groupBy("origin", "ym")
        .agg(
            count("*").alias("report_count"),
            hll_sketch_agg("aircraft", SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and all-time distinct aircraft per origin from :func:`build_aircraft_sketches` output."""
    return (
        sketches.withColumn("ym", _explode_month_and_all_time())
        .groupBy("origin", "ym")
        .agg(
            F.sum("report_count").alias("report_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("aircraft_estimate"),
        )
    )


def find_frequent_late_routes(
    reports: DataFrame, min_share: float = 0.0025
) -> DataFrame:
    """Find routes that account for at least ``min_share`` of all late arrivals.

    Route cardinality is limited by the number of airport pairs, so one counter per route is already
    a bounded-size summary and ``late_estimate`` is exact.
    """
    route_counts = (
        reports.filter(col("arr_delay") >= LATE_THRESHOLD_MINUTES)
        .groupBy("origin", "dest")
        .agg(count("*").alias("late_estimate"))
    )
    counts_with_total = route_counts.withColumn(
        "late_total", route_counts.agg(F.sum("late_estimate")).scalar()
    )
    return counts_with_total.filter(
        col("late_estimate") >= min_share * col("late_total")
    )
