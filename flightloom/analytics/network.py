"""Route network analytics. Flights are aggregated to routes or timetables before running graph algorithms."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    lead,
    lit,
    sequence,
)

from flightloom.functions.instants import DAY, MINUTE, shift, utc_date, utc_midnight
from flightloom.functions.months import month_of
from flightloom.layout import FLIGHT_KEY
from flightloom.operators.graphs import (
    connected_components,
    page_rank,
    relax_until_converged,
    shortest_paths,
)
from flightloom.operators.latest import top_n_per_key
from flightloom.operators.partitioning import with_join_hint
from flightloom.workspace import materialize


def _exclude_cancelled(reports: DataFrame) -> DataFrame:
    return reports.filter(~col("cancelled").eqNullSafe(1))


def compute_airport_pagerank(reports: DataFrame) -> DataFrame:
    """Compute each airport's monthly PageRank, with routes weighted by flight count."""
    routes = (
        reports.select(*FLIGHT_KEY, "dest")
        .distinct()
        .groupBy(month_of(col("fl_date")).alias("ym"), "origin", "dest")
        .agg(count("*").alias("weight"))
    )
    return page_rank(routes, ["ym"]).withColumnRenamed("node", "airport")


def find_carrier_itineraries(reports: DataFrame) -> DataFrame:
    """Find the minimum number of legs and the first hop between each pair of airports, per carrier."""
    routes = (
        _exclude_cancelled(reports)
        .select("unique_carrier", "origin", "dest")
        .distinct()
    )
    return shortest_paths(routes.withColumn("length", lit(1)), ["unique_carrier"]).drop(
        "length"
    )


def compute_shortest_distances(reports: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths in miles, using each route's most frequently reported distance."""
    distance_counts = (
        reports.filter(col("distance") > 0)
        .groupBy("origin", "dest", col("distance").alias("length"))
        .count()
    )
    routes = top_n_per_key(
        distance_counts, ["origin", "dest"], [desc("count"), "length"], 1
    )
    return shortest_paths(routes).select(
        "origin", "dest", col("length").alias("miles"), "legs"
    )


def find_connected_components(reports: DataFrame) -> DataFrame:
    """Find each airport's connected component and its size in each carrier's monthly route graph."""
    routes = _exclude_cancelled(reports).select(
        "unique_carrier", month_of(col("fl_date")).alias("ym"), "origin", "dest"
    )
    members = connected_components(routes.distinct(), ["unique_carrier", "ym"])
    component_keys = ["unique_carrier", "ym", "component"]
    return members.join(
        members.groupBy(*component_keys).count(), component_keys
    ).select(
        "unique_carrier",
        "ym",
        col("node").alias("airport"),
        col("component").alias("network"),
        col("count").alias("network_size"),
    )


def compute_earliest_arrivals(
    arrivals: DataFrame, min_connection_time: int = 45 * MINUTE
) -> DataFrame:
    """Compute the earliest arrival at each airport from the busiest origin, for each UTC start date.

    Itineraries use actual flight times and require at least ``min_connection_time`` between legs.
    """
    flights = materialize(
        arrivals.filter(col("dep_time") < col("arr_time"))
        .groupBy("origin", "dest", "dep_time")
        .agg(F.min("arr_time").alias("arr_time"), count("*").alias("flights"))
        .withColumn("day", utc_date(col("dep_time")))
    )
    origin_stats = flights.groupBy("origin").agg(
        F.sum("flights").alias("flights"), F.min("day").alias("first_day")
    )
    busiest_origin = (
        origin_stats.orderBy(desc("flights"), "origin")
        .select("origin", "first_day")
        .first()
    )
    start_airport, first_day = busiest_origin or (None, None)
    start_airport_col = lit(start_airport).cast("string")
    timetable = materialize(
        _build_daily_timetable(flights, lit(first_day).cast("date"))
    )

    def expand_frontier(frontier: DataFrame, frontier_size: int) -> DataFrame:
        ready_times = frontier.select(
            "start_date", col("airport").alias("origin"), "ready_at"
        )
        return (
            timetable.join(
                with_join_hint(
                    ready_times.withColumn("day", utc_date(col("ready_at"))),
                    frontier_size,
                ),
                ["origin", "day"],
            )
            .filter(col("dep_time") >= col("ready_at"))
            .select(
                "start_date",
                col("dest").alias("airport"),
                shift(col("arr_time"), min_connection_time).alias("ready_at"),
            )
        )

    seeds = (
        flights.filter(col("origin") == start_airport_col)
        .select(col("day").alias("start_date"), col("origin").alias("airport"))
        .distinct()
        .withColumn("ready_at", utc_midnight(col("start_date")))
    )
    return (
        relax_until_converged(
            seeds, ["start_date", "airport"], ["ready_at"], expand_frontier
        )
        .filter(col("airport") != start_airport_col)
        .withColumns(
            {
                "start_airport": start_airport_col,
                "arrives_at": shift(col("ready_at"), -min_connection_time),
            }
        )
        .drop("ready_at")
    )


def _build_daily_timetable(flights: DataFrame, first_day: Column) -> DataFrame:
    """Build candidate departures per airport and day, so the search only joins to one day's flights.

    Each day contains its own flights and, per route, a synthetic end-of-day departure with the
    earliest arrival time among flights on later days.
    """
    eligible_flights = flights.filter(col("day") >= first_day).select(
        "origin", "dest", "day", "dep_time", "arr_time"
    )
    route_window_desc = Window.partitionBy("origin", "dest").orderBy(desc("day"))
    route_days = (
        eligible_flights.groupBy("origin", "dest", "day")
        .agg(F.min("arr_time").alias("arr_time"))
        .withColumns(
            {
                "arr_time": F.min("arr_time").over(route_window_desc),
                "longest_wait": datediff(
                    "day", coalesce(lead("day").over(route_window_desc), first_day)
                ),
            }
        )
    )
    synthetic_flights = (
        route_days.filter(col("longest_wait") > 0)
        .withColumn("wait", explode(sequence(lit(1), "longest_wait")))
        .withColumn("day", date_sub("day", col("wait")))
        .withColumn("dep_time", shift(utc_midnight(col("day")), DAY))
    )
    return eligible_flights.unionByName(
        synthetic_flights.select(*eligible_flights.columns)
    )
