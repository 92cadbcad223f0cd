"""On-time performance and delay metrics. ``flights`` must contain one report per flight."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    grouping_id,
    lead,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    shiftleft,
    sqrt,
    try_divide,
    unix_date,
    weekday,
    when,
)

from flightloom.functions.clocks import clock_minutes, is_clock
from flightloom.functions.instants import whole_units
from flightloom.functions.months import month_of
from flightloom.layout import LATE_THRESHOLD_MINUTES
from flightloom.operators.histograms import (
    with_cumulative_counts,
    histogram,
    percentile,
)

ALL = "ALL"
DELAY_CAUSES = (
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)
CANCELLATION_REASONS = {
    "A": "carrier",
    "B": "weather",
    "C": "air_system",
    "D": "security",
}


def _month() -> Column:
    return month_of(col("fl_date")).alias("ym")


def _is_cancelled() -> Column:
    return col("cancelled") == 1


def summarize_carrier_punctuality(flights: DataFrame) -> DataFrame:
    """Aggregate on-time metrics by carrier and month, with subtotals for each and a grand total."""
    count_cols = ("flights", "cancelled_flights", "diverted_flights", "arrivals")
    monthly_metrics = flights.groupBy("unique_carrier", _month()).agg(
        F.count("*").alias("flights"),
        count_if(_is_cancelled()).alias("cancelled_flights"),
        count_if(col("diverted") == 1).alias("diverted_flights"),
        F.count("arr_delay").alias("arrivals"),
        count_if(col("arr_delay") < LATE_THRESHOLD_MINUTES).alias("on_time"),
        F.sum("arr_delay").alias("delay"),
    )
    totals = monthly_metrics.cube("unique_carrier", "ym").agg(
        lit(["carrier_month", "carrier", "month", "all"])[grouping_id()].alias("grain"),
        *(F.sum(name).alias(name) for name in (*count_cols, "on_time", "delay")),
    )
    return totals.fillna(ALL, ["unique_carrier", "ym"]).select(
        "grain",
        "unique_carrier",
        "ym",
        *count_cols,
        try_divide("on_time", "arrivals").alias("on_time_share"),
        try_divide("delay", "arrivals").alias("mean_arr_delay"),
    )


def compute_departure_delay_distribution(flights: DataFrame) -> DataFrame:
    """Compute exact percentiles, mean and sample standard deviation of departure delays per origin."""
    delay, count = col("value"), col("count")
    delay_histogram = with_cumulative_counts(
        histogram(flights, ["origin"], col("dep_delay")), ["origin"]
    )
    mean = F.sum(delay * count).over(Window.partitionBy("origin")) / col("total")
    sum_of_squares = F.sum(count * F.pow(delay - col("mean"), 2))
    return (
        delay_histogram.withColumn("mean", mean)
        .groupBy("origin")
        .agg(
            F.sum(count).alias("flights"),
            *(percentile(percent).alias(f"p{percent}") for percent in (50, 90, 99)),
            F.max(delay).alias("max_delay"),
            F.max("mean").alias("mean_delay"),
            sqrt(try_divide(sum_of_squares, F.sum(count) - 1)).alias("stddev_delay"),
        )
    )


def compute_delay_cause_shares(flights: DataFrame) -> DataFrame:
    """Compute the flight count, delay minutes and share of total delay for each cause, per carrier and month."""
    total_delay_minutes = F.sum("delay_minutes").over(
        Window.partitionBy("unique_carrier", "ym")
    )
    return (
        flights.select("unique_carrier", _month(), *DELAY_CAUSES)
        .unpivot(["unique_carrier", "ym"], list(DELAY_CAUSES), "cause", "minutes")
        .filter(col("minutes") > 0)
        .groupBy("unique_carrier", "ym", "cause")
        .agg(F.count("*").alias("flights"), F.sum("minutes").alias("delay_minutes"))
        .withColumn("minute_share", col("delay_minutes") / total_delay_minutes)
    )


def count_cancellations(flights: DataFrame) -> DataFrame:
    """Count cancellations per origin and month, with one column per reason."""
    code = coalesce("cancellation_code", lit(""))
    reason_conditions = {
        f"by_{reason}": code == reason_code
        for reason_code, reason in CANCELLATION_REASONS.items()
    }
    reason_conditions["by_unknown"] = ~code.isin(*CANCELLATION_REASONS)
    return flights.groupBy("origin", _month()).agg(
        F.count("*").alias("flights"),
        *(
            count_if(_is_cancelled() & condition).alias(name)
            for name, condition in reason_conditions.items()
        ),
        (count_if(_is_cancelled()) / F.count("*")).alias("cancelled_share"),
    )


def evaluate_delay_thresholds(flights: DataFrame, max_threshold: int = 60) -> DataFrame:
    """Evaluate departure delay thresholds from 0 to ``max_threshold`` minutes as predictors of late arrival.

    Flights are pre-aggregated by the highest threshold they meet, so only the counts are compared
    with every threshold. A zero-count row ensures that every threshold appears even for empty input.
    """
    clamped_delay = greatest(least("dep_delay", lit(max_threshold)), lit(-1))
    counts = (
        flights.dropna(subset=["dep_delay", "arr_delay"])
        .groupBy(
            clamped_delay.alias("reached"),
            (col("arr_delay") >= LATE_THRESHOLD_MINUTES).alias("is_late"),
        )
        .count()
        .unionByName(
            flights.sparkSession.range(1, numPartitions=1).toDF("count"),
            allowMissingColumns=True,
        )
    )
    predicted_late = col("reached") >= col("threshold")
    is_late = col("is_late")

    def count_flights(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        counts.withColumn("threshold", explode(sequence(lit(0), lit(max_threshold))))
        .groupBy("threshold")
        .agg(
            count_flights(predicted_late & is_late).alias("true_late"),
            count_flights(predicted_late & ~is_late).alias("false_late"),
            count_flights(~predicted_late & is_late).alias("missed_late"),
            count_flights(~predicted_late & ~is_late).alias("true_on_time"),
            try_divide(
                count_flights(predicted_late & is_late), count_flights(predicted_late)
            ).alias("late_if_flagged"),
            try_divide(
                count_flights(predicted_late & is_late), count_flights(is_late)
            ).alias("flagged_if_late"),
        )
    )


def summarize_by_weekday_and_hour(flights: DataFrame) -> DataFrame:
    """Aggregate departure delay and taxi time by origin, local weekday (1 is Monday) and scheduled hour."""
    scheduled_hour = whole_units(clock_minutes(col("crs_dep_time")), 60)
    day_of_week = (weekday("fl_date") + whole_units(scheduled_hour, 24)) % 7 + 1
    return (
        flights.filter(col("dep_delay").isNotNull() & is_clock(col("crs_dep_time")))
        .groupBy(
            "origin",
            day_of_week.cast("int").alias("day_of_week"),
            (scheduled_hour % 24).cast("int").alias("local_hour"),
        )
        .agg(
            F.count("*").alias("flights"),
            (count_if(col("dep_delay") >= LATE_THRESHOLD_MINUTES) / F.count("*")).alias(
                "late_share"
            ),
            avg("dep_delay").alias("mean_dep_delay"),
            avg("taxi_out").alias("mean_taxi_out"),
        )
    )


def compute_rolling_delay(
    flights: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute each origin's rolling mean departure delay for every date from its first flight to its last.

    Flights are pre-aggregated, so the windows process one row per origin and day regardless of volume.
    """
    date = col("fl_date")
    origin_window = Window.partitionBy("origin").orderBy("fl_date")
    daily_totals = (
        flights.filter(col("dep_delay").isNotNull())
        .groupBy("origin", "fl_date")
        .agg(F.count("*").alias("flights"), F.sum("dep_delay").alias("delay"))
        .withColumn(
            "days_to_next",
            coalesce(datediff(lead(date).over(origin_window), date), lit(1)),
        )
    )
    gap_filled_totals = daily_totals.withColumn(
        "days_on", explode(sequence(lit(0), col("days_to_next") - 1))
    ).select(
        "origin",
        date_add(date, col("days_on")).alias("fl_date"),
        *(
            when(col("days_on") == 0, col(name)).otherwise(0).alias(name)
            for name in ("flights", "delay")
        ),
    )
    metrics = {}
    for num_days in window_days:
        rolling_window = origin_window.rowsBetween(1 - num_days, 0)
        flight_count = F.sum("flights").over(rolling_window)
        metrics[f"flights_{num_days}d"] = flight_count
        metrics[f"mean_delay_{num_days}d"] = try_divide(
            F.sum("delay").over(rolling_window), flight_count
        )
    return gap_filled_totals.withColumns(metrics).drop("delay")


def find_disruption_streaks(flights: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of consecutive days when at least a third of an origin's flights were late or cancelled."""
    is_disrupted = _is_cancelled() | (col("dep_delay") >= LATE_THRESHOLD_MINUTES)
    disrupted_days = (
        flights.groupBy("origin", "fl_date")
        .agg(
            F.count("*").alias("flights"),
            count_if(is_disrupted).alias("disrupted_flights"),
        )
        .filter(col("disrupted_flights") * 3 >= col("flights"))
    )
    # Gaps and islands: the date minus the row number is constant across consecutive dates.
    streak_id = unix_date("fl_date") - row_number().over(
        Window.partitionBy("origin").orderBy("fl_date")
    )
    return (
        disrupted_days.withColumn("streak", streak_id)
        .groupBy("origin", "streak")
        .agg(
            F.min("fl_date").alias("first_date"),
            F.max("fl_date").alias("last_date"),
            F.count("*").cast("int").alias("day_count"),
            F.sum("flights").alias("flights"),
            F.sum("disrupted_flights").alias("disrupted_flights"),
        )
        .filter(col("day_count") >= min_days)
        .drop("streak")
    )


def find_chronically_late_flights(
    flights: DataFrame, min_flights: int = 5
) -> DataFrame:
    """Find scheduled flights that arrive late or are cancelled more than half the time."""
    # Pack the ordering (highest delay, then earliest date) into one number to keep this a hash aggregation.
    sort_key = shiftleft(col("arr_delay").cast("bigint"), 24) - unix_date("fl_date")
    return (
        flights.groupBy("unique_carrier", "fl_num", "origin", "dest")
        .agg(
            F.count("*").alias("flights"),
            count_if(
                _is_cancelled() | (col("arr_delay") >= LATE_THRESHOLD_MINUTES)
            ).alias("bad_flights"),
            F.max("arr_delay").alias("worst_delay"),
            max_by("fl_date", sort_key).alias("worst_date"),
        )
        .filter(
            (col("flights") >= min_flights) & (col("bad_flights") * 2 > col("flights"))
        )
    )
