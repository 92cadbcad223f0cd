"""Streaming jobs that maintain per-flight state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    struct,
    unix_micros,
    when,
)

from flightloom.functions.instants import (
    DAY,
    MINUTE,
    elapsed_micros,
    shift,
    whole_units,
)
from flightloom.layout import ARRIVED, DEPARTED, FLIGHT_KEY
from flightloom.sinks.tables import PartitionedTable
from flightloom.streaming.feed import UpsertJob, deduplicate_messages
from flightloom.workspace import materialize


class StatusBoard(UpsertJob):
    """Tracks each flight's latest status. An arrival takes precedence over any departure, even one received later."""

    schema = """fl_date date, unique_carrier string, fl_num string, origin string, dest string,
        status string, status_time timestamp, message_id bigint, dep_delay double, arr_delay double,
        message_count bigint, departure_seen boolean"""
    partition = "fl_date"
    key = FLIGHT_KEY

    def aggregate(self, feed: DataFrame) -> DataFrame:
        status = col("status")
        value_cols = (
            "received_at",
            "message_id",
            "dest",
            "status",
            "status_time",
            "dep_delay",
            "arr_delay",
        )
        messages = feed.withColumnsRenamed(
            {"event": "status", "notify_time": "status_time"}
        )
        return (
            deduplicate_messages(
                messages.filter(status.isin(DEPARTED, ARRIVED)).select(
                    *self.key, *value_cols
                )
            )
            .groupBy(*self.key)
            .agg(
                F.max(
                    struct((status == ARRIVED).alias("has_arrived"), *value_cols)
                ).alias("current"),
                count("*").alias("message_count"),
                bool_or(status == DEPARTED).alias("departure_seen"),
            )
            .select(*self.key, "current.*", "message_count", "departure_seen")
            .drop("has_arrived", "received_at")
        )


class OverdueFlights(UpsertJob):
    """Alerts on flights with no arrival message received within their scheduled duration plus a grace period.

    The clock is the maximum ``received_at`` seen so far, so replaying history produces the same
    alerts. Flights not cleared by a timely arrival stay in the ``waiting`` table until they are due.
    They then become alerts, and ``resolved_at`` is set when the arrival is received. A batch reads only
    the date partitions of its updated flights and those that the clock advances through.
    """

    grace = 30 * MINUTE
    schema = """fl_date date, unique_carrier string, fl_num string, origin string, dest string,
        due_at timestamp, resolved_at timestamp"""
    partition = "fl_date"
    key = FLIGHT_KEY

    @property
    def waiting(self) -> PartitionedTable:
        """Flights that are not yet due, partitioned by UTC due date in days since the Unix epoch."""
        return self.table("waiting", f"{self.schema}, due_day bigint", "due_day")

    def aggregate(self, feed: DataFrame) -> DataFrame:
        due_at = shift(
            col("notify_time"),
            elapsed_micros(col("crs_dep_time"), col("crs_arr_time")) + self.grace,
        )
        is_departure = col("event") == DEPARTED
        departure = struct("received_at", "message_id", "dest", due_at.alias("due_at"))
        return (
            feed.groupBy(*self.key)
            .agg(
                F.min(when(is_departure, departure)).alias("first_departure"),
                F.min(when(col("event") == ARRIVED, col("received_at"))).alias(
                    "resolved_at"
                ),
                F.max("received_at").alias("heard_at"),
                # An earlier departure message may arrive out of order and move the flight to another partition.
                collect_set(when(is_departure, _epoch_day(due_at))).alias("due_days"),
            )
            .select(
                *self.key,
                "first_departure.dest",
                "first_departure.due_at",
                "resolved_at",
                "heard_at",
                "due_days",
            )
        )

    def process(self, updates: DataFrame, batch_id: int) -> None:
        """Write alerts before removing their flights from ``waiting``, so a replay can finish a partial batch."""
        updates = materialize(updates)
        prev_time, now = self._advance_clock(updates, batch_id)
        if now is None:
            return
        due_at = col("due_at")
        is_due = unix_micros(due_at) < now
        self.waiting.recover()
        due_days = [
            day
            for day in self.waiting.partitions()
            if (prev_time or now) // DAY <= int(day) <= now // DAY
        ]
        expired = (
            self.waiting.read(due_days)
            .filter(is_due)
            .join(updates, list(self.key), "left_anti")
        )
        flights = updates.drop("heard_at", "due_days")
        alert_candidates = flights.filter(
            coalesce(col("resolved_at") > due_at, due_at.isNotNull())
        )
        self.totals.replace(
            flights.select(*self.key).union(expired.select(*self.key)),
            alert_candidates.filter(is_due).unionByName(expired.drop("due_day")),
        )
        self.waiting.replace(
            expired.select(*self.key, "due_day").union(
                updates.select(*self.key, explode("due_days"))
            ),
            alert_candidates.filter(~is_due).withColumn("due_day", _epoch_day(due_at)),
        )

    def _advance_clock(
        self, updates: DataFrame, batch_id: int
    ) -> tuple[int | None, int | None]:
        """Persist the feed clock for this batch and return its previous and new values in epoch microseconds."""
        clock = self.table("clock", "heard_at timestamp, batch_id bigint", "batch_id")
        prev_batch_id = max(
            (batch for batch in map(int, clock.partitions()) if batch < batch_id),
            default=None,
        )
        received_times = updates.select("heard_at").union(
            clock.read([str(prev_batch_id)]).select("heard_at")
        )
        clock.overwrite_partition(
            received_times.agg(F.max("heard_at").alias("heard_at")), batch_id
        )
        clock_df = clock.read([str(prev_batch_id), str(batch_id)])
        time_by_batch = dict(
            clock_df.select("batch_id", unix_micros("heard_at")).collect()
        )
        return time_by_batch.get(prev_batch_id), time_by_batch[batch_id]


def _epoch_day(timestamp: Column) -> Column:
    return whole_units(unix_micros(timestamp), DAY)
