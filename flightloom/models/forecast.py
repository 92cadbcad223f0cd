"""Forecast daily departures per airport from the same weekday in previous weeks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    unix_date,
)

from flightloom.layout import FLIGHT_KEY
from flightloom.workspace import materialize_and_measure

# Minimum averaging window, so that a single flight at a new airport is not forecast as a weekly service.
MIN_HISTORY_DAYS = 28


def backtest_departures(
    reports: DataFrame, test_days: int = 28, half_life_weeks: float = 12
) -> DataFrame:
    """Return actual and forecast departures per origin for the last ``test_days`` dates.

    The forecast is an exponentially weighted mean of the same weekday, from the origin's first
    flight up to the test period. Days without flights count as zero, and weights halve every
    ``half_life_weeks``.
    """
    daily, metrics = materialize_and_measure(
        reports.select(*FLIGHT_KEY)
        .distinct()
        .groupBy("origin", "fl_date")
        .agg(count("*").alias("flights")),
        last_day=F.max(unix_date("fl_date")),
    )
    first_test_date = date_from_unix_date(
        lit(metrics["last_day"]).cast("int") - (test_days - 1)
    )
    decay = lit(0.5 ** (1 / half_life_weeks))
    lag_days = datediff(first_test_date, "fl_date")
    weighted = col("flights") * F.pow(decay, floor((lag_days - 1) / 7))
    # Weekdays are numbered relative to the first test date, which is weekday 0.
    history = (
        daily.filter(lag_days > 0)
        .groupBy("origin", pmod(-lag_days, lit(7)).alias("weekday"))
        .agg(
            F.sum(weighted).alias("weighted_flights"),
            F.max(lag_days).alias("days_known"),
        )
        .withColumn(
            "days_known", F.max("days_known").over(Window.partitionBy("origin"))
        )
    )
    weeks = floor((greatest("days_known", lit(MIN_HISTORY_DAYS)) + col("weekday")) / 7)
    total_weight = (1 - F.pow(decay, weeks)) / (1 - decay)
    forecasts = history.select(
        "origin", "weekday", (col("weighted_flights") / total_weight).alias("forecast")
    )
    calendar = (
        history.select("origin")
        .distinct()
        .withColumn("day", explode(sequence(lit(0), lit(test_days - 1))))
        .select(
            "origin",
            date_add(first_test_date, "day").alias("fl_date"),
            (col("day") % 7).alias("weekday"),
        )
    )
    return (
        calendar.join(forecasts, ["origin", "weekday"], "left")
        .join(daily.filter(lag_days <= 0), ["origin", "fl_date"], "left")
        .fillna(0, ["flights", "forecast"])
        .select("origin", "fl_date", "flights", "forecast")
    )
