"""Append-only jobs that write one row per message, or pair of messages, in the live feed."""

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod

from flightloom.filesystem import exists, touch
from flightloom.functions.instants import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    elapsed_micros,
    utc_date,
    whole_units,
)
from flightloom.functions.text import join_escaped, get_unescaped_field
from flightloom.layout import ARRIVED, DEPARTED, FLIGHT_KEY
from flightloom.models import arrival_delay
from flightloom.models.features import ROUTE_KEY, RouteModel
from flightloom.sources.tables import EVENT_FEED
from flightloom.streaming.feed import AppendJob, deduplicate_messages

LATE_MESSAGE_SECONDS = HOUR // SECOND


class FeedArchive(AppendJob):
    """Stores deduplicated messages, partitioned by UTC event date, and flags late-arriving ones."""

    schema = f"{EVENT_FEED.schema}, lag_seconds bigint, is_late boolean, event_day date"
    partition = "event_day"

    def rows(self, feed: DataFrame) -> DataFrame:
        lag = whole_units(
            elapsed_micros(col("notify_time"), col("received_at")), SECOND
        )
        return deduplicate_messages(feed).withColumns(
            {
                "lag_seconds": lag,
                "is_late": lag > LATE_MESSAGE_SECONDS,
                "event_day": utc_date(col("notify_time")),
            }
        )


class CompletedFlights(AppendJob):
    """Joins each departure to its flight's arrivals within the next 24 hours. Either may be received first.

    The join key is salted over a ``salts`` by ``salts`` grid to spread hot keys across tasks. Each
    departure is replicated across one row of the grid, and each arrival across one column.
    The checkpointed state depends on ``salts``, so it must not change for an existing job folder.

    Every message is shuffled and stored once per replica, so its carrier, flight number and origin
    are packed into one string, which takes half the space of three short ones.
    """

    salts = 3
    schema = """departed_id bigint, arrived_id bigint, unique_carrier string, fl_num string, origin string,
        departed_at timestamp, arrived_at timestamp, gate_minutes bigint, minutes_made_up double, fl_date date"""
    partition = "fl_date"

    def rows(self, feed: DataFrame) -> DataFrame:
        key_cols = [name for name in FLIGHT_KEY if name != "fl_date"]
        packed_key = join_escaped(*key_cols).alias("flight")
        salt = pmod(F.hash("message_id"), lit(self.salts))
        grid_row = [salt * self.salts + i for i in range(self.salts)]
        grid_column = [i * self.salts + salt for i in range(self.salts)]

        def build_join_side(
            event: str, delay_col: str, cells: list[Column]
        ) -> DataFrame:
            messages = feed.filter(col("event") == event).select(
                "message_id", "notify_time", "fl_date", delay_col, packed_key
            )
            return (
                deduplicate_messages(messages)
                .withColumn("cell", explode(array(*cells)))
                .withColumnsRenamed(
                    {"message_id": f"{event}_id", "notify_time": f"{event}_at"}
                )
            )

        gate_to_gate_micros = elapsed_micros(col("departed_at"), col("arrived_at"))
        return (
            build_join_side(DEPARTED, "dep_delay", grid_row)
            .join(
                build_join_side(ARRIVED, "arr_delay", grid_column),
                ["fl_date", "flight", "cell"],
            )
            .filter(gate_to_gate_micros.between(0, DAY))
            .withColumns(
                {
                    name: get_unescaped_field(col("flight"), index)
                    for index, name in enumerate(key_cols)
                }
            )
            .withColumn("gate_minutes", whole_units(gate_to_gate_micros, MINUTE))
            .withColumn("minutes_made_up", col("dep_delay") - col("arr_delay"))
            .drop("dep_delay", "arr_delay", "flight", "cell")
        )


class ArrivalPredictions(AppendJob):
    """Predicts the arrival delay of every departure, using one saved model for the lifetime of the job."""

    schema = (
        "message_id bigint, dep_delay double, predicted_arr_delay double, fl_date date"
    )
    partition = "fl_date"

    def train_once(self, flights: DataFrame) -> None:
        """Train on historical ``flights`` and save the model, unless a previous run already saved one."""
        success_marker = f"{self.folder}/model/_SUCCESS"
        if not exists(self.spark, success_marker):
            arrival_delay.train(flights).save(f"{self.folder}/model")
            touch(self.spark, success_marker)

    def rows(self, feed: DataFrame) -> DataFrame:
        departures = feed.filter(
            (col("event") == DEPARTED) & col("dep_delay").isNotNull()
        )
        inputs = departures.select(
            "message_id", "fl_date", "dep_delay", "distance", *ROUTE_KEY
        )
        model = RouteModel.load(
            self.spark, f"{self.folder}/model", LinearRegressionModel
        )
        return arrival_delay.predict(model, deduplicate_messages(inputs)).drop(
            "distance", *ROUTE_KEY
        )
