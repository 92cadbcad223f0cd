"""Operational dependencies between flights: aircraft rotations, taxi queues and passenger connections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from flightloom.functions.clocks import is_clock
from flightloom.functions.instants import (
    HOUR,
    MINUTE,
    elapsed_micros,
    shift,
    whole_units,
)
from flightloom.functions.text import aircraft_id
from flightloom.layout import ARRIVED, DEPARTED, LATE_THRESHOLD_MINUTES
from flightloom.operators.events import by_event
from flightloom.operators.sequences import with_sequence_columns
from flightloom.operators.timelines import (
    count_points_in_span,
    count_open_intervals,
    trailing_totals,
)


def _with_aircraft_id(flights: DataFrame) -> DataFrame:
    return flights.withColumn("aircraft", aircraft_id(col("tail_num"))).filter(
        col("aircraft").isNotNull()
    )


def compute_turnarounds(events: DataFrame) -> DataFrame:
    """Pair each completed flight with the aircraft's next flight and compute the ground time in minutes."""
    completed_flights = _with_aircraft_id(
        events.filter((col("event") == ARRIVED) & col("dep_time").isNotNull())
    )
    legs = completed_flights.select(
        "aircraft", "dep_time", "report_id", "origin", "dest", "notify_time"
    )
    arrival = struct("report_id", "dest", "notify_time")
    inbound = col("previous")
    return (
        with_sequence_columns(
            legs, ["aircraft"], ["dep_time", "report_id"], previous=arrival
        )
        .filter(inbound.isNotNull())
        .select(
            inbound["report_id"].alias("report_id"),
            col("report_id").alias("next_report_id"),
            "aircraft",
            inbound["dest"].alias("airport"),
            whole_units(
                elapsed_micros(inbound["notify_time"], col("dep_time")), MINUTE
            ).alias("ground_minutes"),
            (inbound["dest"] == col("origin")).alias("same_airport"),
        )
    )


def find_delay_chains(flights: DataFrame) -> DataFrame:
    """Find chains of consecutive legs, per aircraft and day, where a late departure follows a late arrival."""
    rotation_keys = ["aircraft", "fl_date"]
    valid_flights = _with_aircraft_id(
        flights.dropna(subset=["dep_delay", "arr_delay"]).filter(
            is_clock(col("crs_dep_time"))
        )
    )
    legs = with_sequence_columns(
        valid_flights.select(
            *rotation_keys,
            "crs_dep_time",
            "report_id",
            "origin",
            "dest",
            "dep_delay",
            "arr_delay",
        ),
        rotation_keys,
        ["crs_dep_time", "report_id"],
        previous=struct("report_id", "dest", "arr_delay"),
    )
    propagated_delays = legs.filter(
        (col("previous.dest") == col("origin"))
        & (col("previous.arr_delay") >= LATE_THRESHOLD_MINUTES)
        & (col("dep_delay") >= LATE_THRESHOLD_MINUTES)
    ).select(
        *rotation_keys,
        col("position").alias("leg"),
        col("previous").alias("inbound"),
        "report_id",
        "dep_delay",
    )
    # Gaps and islands: the leg number minus the row number after filtering is constant within a chain.
    chain_id = col("leg") - col("position")
    chains = (
        with_sequence_columns(propagated_delays, rotation_keys, ["leg"])
        .groupBy(*rotation_keys, chain_id)
        .agg(
            min_by("inbound.report_id", "leg").alias("root_report_id"),
            min_by("inbound.arr_delay", "leg").alias("root_arr_delay"),
            count("*").alias("later_flights"),
            F.sum("dep_delay").alias("later_delay_minutes"),
            max_by("report_id", "leg").alias("last_report_id"),
        )
    )
    return chains.select(
        "root_report_id",
        *rotation_keys,
        "root_arr_delay",
        "later_flights",
        "later_delay_minutes",
        "last_report_id",
    )


def compute_taxi_queue_lengths(arrivals: DataFrame) -> DataFrame:
    """Count the other flights taxiing out at each flight's origin when it left the gate."""
    taxi_intervals = arrivals.filter(col("dep_time") < col("wheels_off"))
    queue_lengths = (
        count_open_intervals(taxi_intervals, ["origin"], "dep_time", "wheels_off")
        .filter(col("opened") > 0)
        .select(
            "origin",
            col("instant").alias("dep_time"),
            (col("level") - 1).alias("queue_length"),
        )
    )
    return taxi_intervals.join(queue_lengths, ["origin", "dep_time"]).select(
        "message_id", "origin", "dep_time", "taxi_out", "queue_length"
    )


def count_missed_connections(
    arrivals: DataFrame,
    min_layover: int = 45 * MINUTE,
    max_layover: int = 120 * MINUTE,
    min_connection_time: int = 30 * MINUTE,
) -> DataFrame:
    """Count scheduled and missed connections per airport, carrier and day.

    A connection has a scheduled layover between ``min_layover`` and ``max_layover``. It is missed
    if the actual layover is shorter than ``min_connection_time``. Flight pairs are counted without
    being materialized, because their number grows quadratically with a hub's traffic.
    """
    flights = arrivals.dropna(
        subset=["crs_dep_time", "dep_time", "crs_arr_time", "arr_time"]
    )
    layover = elapsed_micros(col("crs_arr_time"), col("crs_dep_time"))
    ready_at = shift(col("arr_time"), min_connection_time)
    # With corrupt timestamps, a flight that returns to its origin can match as its own connection.
    is_self_connection = (col("origin") == col("dest")) & layover.between(
        min_layover, max_layover
    )
    inbound = flights.groupBy(
        col("dest").alias("airport"),
        "unique_carrier",
        "fl_date",
        shift(col("crs_arr_time"), min_layover).alias("time"),
        ready_at.alias("mark"),
    ).agg(count("*").alias("flights"))
    outbound = flights.groupBy(
        col("origin").alias("airport"),
        "unique_carrier",
        col("crs_dep_time").alias("time"),
        col("dep_time").alias("mark"),
    ).agg(count("*").alias("weight"))
    group_keys = ["airport", "unique_carrier", "fl_date"]
    connection_counts = count_points_in_span(
        inbound, outbound, ["airport", "unique_carrier"], max_layover - min_layover + 1
    ).select(
        *group_keys,
        (col("flights") * col("in_span")).alias("connections"),
        (col("flights") * col("below_mark")).alias("missed"),
    )
    self_connection_adjustments = flights.filter(is_self_connection).select(
        col("dest").alias("airport"),
        "unique_carrier",
        "fl_date",
        lit(-1).alias("connections"),
        when(col("dep_time") < ready_at, -1).otherwise(0).alias("missed"),
    )
    return (
        connection_counts.unionByName(self_connection_adjustments)
        .groupBy(*group_keys)
        .agg(F.sum("connections").alias("connections"), F.sum("missed").alias("missed"))
        .filter(col("connections") > 0)
        .withColumn("missed_share", col("missed") / col("connections"))
    )


def compute_departure_conditions(feed: DataFrame) -> DataFrame:
    """Compute point-in-time airport conditions as of each departure message's receipt, without lookahead.

    Returns the mean departure delay at the origin over the preceding hour and the most recently
    received arrival at the destination.
    """
    is_departure = col("event") == DEPARTED
    is_valid_arrival = (col("event") == ARRIVED) & col("arr_delay").isNotNull()
    messages = (
        feed.filter(is_departure | is_valid_arrival)
        .select(
            "message_id",
            "received_at",
            "origin",
            "dest",
            (~is_departure).alias("is_arrival"),
            by_event("dep_delay", "arr_delay").alias("delay"),
        )
        .distinct()
    )
    # Departures sort first on ties, which excludes arrivals received at the same timestamp.
    departures = with_sequence_columns(
        messages,
        ["dest"],
        ["received_at", "is_arrival", "message_id"],
        previous=when(col("is_arrival"), struct("message_id", "delay")),
    ).filter(~col("is_arrival"))
    totals_by_timestamp = departures.groupBy("origin", "received_at").agg(
        count("delay").alias("departures"), F.sum("delay").alias("minutes")
    )
    rolling_totals = trailing_totals(
        totals_by_timestamp,
        ["origin"],
        "received_at",
        HOUR,
        {"recent_departures": "departures", "recent_minutes": "minutes"},
    )
    return departures.join(rolling_totals, ["origin", "received_at"]).select(
        "message_id",
        "origin",
        "dest",
        coalesce("recent_departures", lit(0)).alias("recent_departures"),
        try_divide("recent_minutes", "recent_departures").alias("recent_dep_delay"),
        col("previous.message_id").alias("last_arrival_id"),
        col("previous.delay").alias("last_arr_delay"),
    )
