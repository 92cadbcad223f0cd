"""Streaming metrics per airport."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lag,
    struct,
    window,
)

from flightloom.functions.instants import (
    HOUR,
    MINUTE,
    elapsed_micros,
    floor_to,
    utc_date,
)
from flightloom.layout import ARRIVED, DEPARTED, FLIGHT_KEY, LATE_THRESHOLD_MINUTES
from flightloom.operators.events import by_event
from flightloom.operators.latest import top_n_per_key
from flightloom.sinks.partitions import collect_partition_values
from flightloom.sinks.tables import PartitionedTable
from flightloom.streaming.feed import UpsertJob, deduplicate_messages
from flightloom.workspace import materialize


class HourlyTraffic(UpsertJob):
    """Counts total and late departures and arrivals per airport and UTC hour."""

    schema = """airport string, hour_start timestamp, departures bigint, arrivals bigint,
        late_departures bigint, late_arrivals bigint, day date"""
    partition = "day"
    key = ("airport", "hour_start")

    def aggregate(self, feed: DataFrame) -> DataFrame:
        is_departure = col("event") == DEPARTED
        is_late = col("delay") >= LATE_THRESHOLD_MINUTES
        messages = feed.filter(col("event").isin(DEPARTED, ARRIVED)).select(
            "message_id",
            "event",
            by_event("origin", "dest").alias("airport"),
            floor_to(col("notify_time"), HOUR).alias("hour_start"),
            by_event("dep_delay", "arr_delay").alias("delay"),
        )
        return (
            deduplicate_messages(messages)
            .groupBy(*self.key)
            .agg(
                count_if(is_departure).alias("departures"),
                count_if(~is_departure).alias("arrivals"),
                count_if(is_departure & is_late).alias("late_departures"),
                count_if(~is_departure & is_late).alias("late_arrivals"),
            )
            .withColumn("day", utc_date(col("hour_start")))
        )


class SlidingArrivalDelay(UpsertJob):
    """Aggregates arrival delay per destination over 60-minute windows that slide every five minutes."""

    schema = """dest string, window_start timestamp, window_end timestamp,
        arrivals bigint, mean_arr_delay double, max_arr_delay double, day date"""
    partition = "day"
    key = ("dest", "window_start")

    def aggregate(self, feed: DataFrame) -> DataFrame:
        arrivals = feed.filter((col("event") == ARRIVED) & col("arr_delay").isNotNull())
        return (
            deduplicate_messages(
                arrivals.select("message_id", "dest", "notify_time", "arr_delay")
            )
            .groupBy("dest", window("notify_time", "60 minutes", "5 minutes"))
            .agg(
                count("*").alias("arrivals"),
                avg("arr_delay").alias("mean_arr_delay"),
                F.max("arr_delay").alias("max_arr_delay"),
            )
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
            .withColumn("day", utc_date(col("window_start")))
            .drop("window")
        )


class DelayEpisodes(UpsertJob):
    """Sessionizes each origin's late departures into episodes, using a 30-minute inactivity gap.

    The state holds one aggregate per origin and 30-minute bucket. Departures within a bucket are never
    further apart than the gap, so episodes consist of whole buckets. Unlike a session window, this
    needs no watermark, and an arbitrarily late message can still merge two episodes.
    """

    quiet_time = 30 * MINUTE
    schema = """origin string, slot timestamp, first_time timestamp, last_time timestamp,
        late_departures bigint, delay_minutes double, worst_delay double, day date"""
    partition = "day"
    key = ("origin", "slot")

    def aggregate(self, feed: DataFrame) -> DataFrame:
        late_departures = feed.filter(
            (col("event") == DEPARTED) & (col("dep_delay") >= LATE_THRESHOLD_MINUTES)
        )
        slot = floor_to(col("notify_time"), self.quiet_time).alias("slot")
        return (
            deduplicate_messages(
                late_departures.select(
                    "message_id", "origin", slot, "notify_time", "dep_delay"
                )
            )
            .groupBy(*self.key)
            .agg(
                F.min("notify_time").alias("first_time"),
                F.max("notify_time").alias("last_time"),
                count("*").alias("late_departures"),
                F.sum("dep_delay").alias("delay_minutes"),
                F.max("dep_delay").alias("worst_delay"),
            )
            .withColumn("day", utc_date(col("slot")))
        )

    def result(self) -> DataFrame:
        origin_window = Window.partitionBy("origin").orderBy("slot")
        exceeds_gap = (
            elapsed_micros(lag("last_time").over(origin_window), col("first_time"))
            > self.quiet_time
        )
        return (
            self.totals.read()
            .withColumn("follows_quiet", exceeds_gap)
            .withColumn("episode", count_if("follows_quiet").over(origin_window))
            .groupBy("origin", "episode")
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                F.sum("late_departures").alias("late_departures"),
                F.sum("delay_minutes").alias("delay_minutes"),
                F.max("worst_delay").alias("worst_delay"),
            )
            .drop("episode")
        )


class WorstAirports(UpsertJob):
    """Ranks the top origins by total departure delay per UTC hour.

    Only a flight's latest departure message counts, and a correction may move it to another hour or day.
    The state therefore tracks every day the flight has appeared on, and all of those days are re-ranked.
    """

    places = 5
    schema = """fl_date date, unique_carrier string, fl_num string, origin string,
        hour_start timestamp, dep_delay double, day date"""
    ranking_schema = """hour_start timestamp, place int, origin string,
        delayed_flights bigint, delay_minutes double, day date"""
    partition = "day"
    key = FLIGHT_KEY

    @property
    def ranking(self) -> PartitionedTable:
        """The table of hourly rankings."""
        return self.table("ranking", self.ranking_schema, "day")

    def aggregate(self, feed: DataFrame) -> DataFrame:
        hour_start = floor_to(col("notify_time"), HOUR).alias("hour_start")
        return (
            feed.filter(col("event") == DEPARTED)
            .groupBy(*self.key)
            .agg(
                F.max(
                    struct("received_at", "message_id", hour_start, "dep_delay")
                ).alias("latest"),
                collect_set(utc_date(col("notify_time"))).alias("days"),
            )
            .select(*self.key, "latest.hour_start", "latest.dep_delay", "days")
        )

    def process(self, updates: DataFrame, batch_id: int) -> None:
        updates = materialize(updates)
        delete_keys = updates.select(*self.key, explode("days").alias("day"))
        delayed_df = (
            updates.filter(col("dep_delay") > 0)
            .withColumn("day", utc_date(col("hour_start")))
            .drop("days")
        )
        self.totals.replace(delete_keys, delayed_df)
        affected_days = collect_partition_values(delete_keys, "day")
        origin_totals = (
            self.totals.read(affected_days)
            .groupBy("day", "hour_start", "origin")
            .agg(
                count("*").alias("delayed_flights"),
                F.sum("dep_delay").alias("delay_minutes"),
            )
        )
        ranked_df = top_n_per_key(
            origin_totals,
            ["hour_start"],
            [desc("delay_minutes"), "origin"],
            self.places,
        )
        self.ranking.overwrite_partitions(ranked_df, affected_days)

    def result(self) -> DataFrame:
        return self.ranking.read()
