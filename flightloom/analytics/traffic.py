"""Traffic volume metrics for markets, routes, airports and airspace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from flightloom.functions.instants import (
    HOUR,
    SECOND,
    elapsed_micros,
    utc_date,
    whole_units,
)
from flightloom.functions.months import month_of, months_later
from flightloom.operators.events import by_event
from flightloom.operators.latest import top_n_per_key
from flightloom.operators.timelines import count_open_intervals, leading_totals


def find_busiest_markets(flights: DataFrame, top_n: int = 10) -> DataFrame:
    """Find each month's ``top_n`` city market pairs by total flights in both directions, with their top carrier."""
    market_cols = ["origin_city_market_id", "dest_city_market_id"]
    carrier_counts = (
        flights.filter(~col("cancelled").eqNullSafe(1))
        .dropna(subset=market_cols)
        .groupBy(
            month_of(col("fl_date")).alias("ym"),
            least(*market_cols).alias("market_a"),
            greatest(*market_cols).alias("market_b"),
            "unique_carrier",
        )
        .count()
    )
    market_pairs = carrier_counts.groupBy("ym", "market_a", "market_b").agg(
        F.sum("count").alias("flights"),
        count("*").alias("carriers"),
        min_by("unique_carrier", struct(-col("count"), "unique_carrier")).alias(
            "top_carrier"
        ),
        (F.max("count") / F.sum("count")).alias("top_share"),
    )
    ranked = top_n_per_key(
        market_pairs, ["ym"], [desc("flights"), "market_a", "market_b"], top_n
    )
    return ranked.select("ym", "place", *market_pairs.drop("ym").columns)


def compare_routes_year_over_year(flights: DataFrame) -> DataFrame:
    """Compare each carrier's routes with the same month of the prior year, where both months have flights."""
    route_keys = ["unique_carrier", "origin", "dest"]
    monthly_counts = flights.groupBy(
        month_of(col("fl_date")).alias("ym"), *route_keys
    ).count()
    # Emit each count twice: for its own month and as the prior-year baseline 12 months later.
    aligned_counts = monthly_counts.withColumn(
        "is_current", explode(lit([True, False]))
    ).withColumn(
        "ym", when(col("is_current"), col("ym")).otherwise(months_later(col("ym"), 12))
    )
    agg_exprs = (
        F.sum(when(col("is_current"), col("count")).otherwise(0)).alias("flights"),
        F.sum(when(~col("is_current"), col("count")).otherwise(0)).alias(
            "flights_year_before"
        ),
    )
    current_count = col("flights")
    prior_count = col("flights_year_before")
    comparable_months = (
        aligned_counts.groupBy("ym")
        .agg(*agg_exprs)
        .filter((current_count > 0) & (prior_count > 0))
    )
    return (
        aligned_counts.groupBy("ym", *route_keys)
        .agg(*agg_exprs)
        .join(comparable_months, "ym", "left_semi")
        .withColumn(
            "trend",
            when(prior_count == 0, "opened")
            .when(current_count == 0, "dropped")
            .otherwise("continued"),
        )
        .withColumn("ratio", try_divide(current_count, prior_count))
    )


def find_peak_hours(events: DataFrame) -> DataFrame:
    """Find the 60-minute window with the most departures and arrivals, per airport and UTC start month."""
    event_counts = events.groupBy(
        by_event("origin", "dest").alias("airport"), "notify_time"
    ).count()
    window_totals = leading_totals(
        event_counts, ["airport"], "notify_time", HOUR, {"load": "count"}
    )
    return window_totals.groupBy(
        "airport", month_of(utc_date(col("notify_time"))).alias("ym")
    ).agg(
        F.sum("count").alias("movements"),
        F.max("load").alias("peak_movements"),
        min_by("notify_time", struct(-col("load"), "notify_time")).alias("peak_start"),
    )


def summarize_airborne_flights(arrivals: DataFrame) -> DataFrame:
    """Compute the airborne flight count, peak concurrency and total airborne seconds per carrier and UTC hour."""
    offset_micros = elapsed_micros(col("hour_start"), col("instant")).cast(
        "decimal(10, 0)"
    )
    airborne_micros = F.sum((col("closed") - col("opened")) * offset_micros)
    return (
        count_open_intervals(arrivals, ["unique_carrier"], "wheels_off", "wheels_on")
        .groupBy("unique_carrier", "hour_start")
        .agg(
            F.sum("opened").alias("flights"),
            F.max("level").alias("peak_airborne"),
            whole_units(airborne_micros, SECOND).alias("airborne_seconds"),
        )
    )
