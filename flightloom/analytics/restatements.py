"""Monthly on-time metrics as of each scheduled run, including restatements from later reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    from_utc_timestamp,
    lag,
    lit,
    struct,
    to_utc_timestamp,
    trunc,
    try_divide,
)

from flightloom.functions.instants import (
    DAY,
    HOUR,
    MINUTE,
    shift,
    utc_date,
    utc_midnight,
)
from flightloom.functions.months import month_of
from flightloom.layout import FLIGHT_KEY, LATE_THRESHOLD_MINUTES
from flightloom.operators.latest import latest_per_key

# Runs are scheduled for the 8th of every month at 17:30 New York time.
RUN_TIME_ZONE = "America/New_York"
RUN_OFFSET_IN_MONTH = 7 * DAY + 17 * HOUR + 30 * MINUTE


def next_run_time(timestamp: Column) -> Column:
    """Return the first scheduled run time at or after ``timestamp``."""
    previous_run_month = trunc(
        utc_date(
            shift(
                from_utc_timestamp(timestamp, RUN_TIME_ZONE), -RUN_OFFSET_IN_MONTH - 1
            )
        ),
        "month",
    )
    return to_utc_timestamp(
        shift(utc_midnight(add_months(previous_run_month, 1)), RUN_OFFSET_IN_MONTH),
        RUN_TIME_ZONE,
    )


def compute_metrics_as_of_runs(reports: DataFrame) -> DataFrame:
    """Compute metrics per month and carrier as of each run that received reports for that group.

    Per-flight deltas are summed cumulatively in run order, which avoids recomputing each run from
    the full report history. In both windows, a partition holds at most one row per run.
    """
    reports_with_run = reports.withColumn("run_at", next_run_time(col("reported_at")))
    flight_versions = latest_per_key(
        reports_with_run, [*FLIGHT_KEY, "run_at"], ["reported_at", "report_id"]
    ).withColumn(
        "before",
        lag(struct("arr_delay")).over(
            Window.partitionBy(*FLIGHT_KEY).orderBy("run_at")
        ),
    )
    delay = col("arr_delay")
    previous_delay = col("before.arr_delay")
    is_new = col("before").isNull()

    def build_metrics(arr_delay: Column) -> dict[str, Column]:
        exprs = {
            "arrivals": arr_delay.isNotNull(),
            "on_time": arr_delay < LATE_THRESHOLD_MINUTES,
            "minutes": arr_delay,
        }
        return {
            name: coalesce(expr.cast("bigint"), lit(0)) for name, expr in exprs.items()
        }

    current_metrics = build_metrics(delay)
    previous_metrics = build_metrics(previous_delay)
    deltas = flight_versions.groupBy(
        "run_at", month_of(col("fl_date")).alias("ym"), "unique_carrier"
    ).agg(
        count_if(is_new).alias("added_flights"),
        count_if(~is_new & ~delay.eqNullSafe(previous_delay)).alias("restated_flights"),
        *(
            F.sum(current_metrics[name] - previous_metrics[name]).alias(name)
            for name in current_metrics
        ),
    )

    def cumulative_sum(name: str) -> Column:
        return F.sum(name).over(
            Window.partitionBy("ym", "unique_carrier").orderBy("run_at")
        )

    return deltas.select(
        "run_at",
        "ym",
        "unique_carrier",
        cumulative_sum("added_flights").alias("flights"),
        cumulative_sum("arrivals").alias("arrivals"),
        try_divide(cumulative_sum("on_time"), cumulative_sum("arrivals")).alias(
            "on_time_share"
        ),
        try_divide(cumulative_sum("minutes"), cumulative_sum("arrivals")).alias(
            "mean_arr_delay"
        ),
        "added_flights",
        "restated_flights",
    )
