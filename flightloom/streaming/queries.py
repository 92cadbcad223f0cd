"""Entry points that run each streaming job over all available input in a data folder.

Each run uses a new folder under ``spark.checkpoint.dir``. To resume a job, instantiate it with
the same folder.
"""

from pyspark.sql import DataFrame, SparkSession

from flightloom.layout import FLIGHT_KEY
from flightloom.plans import inputs
from flightloom.sources.tables import EVENT_FEED, FLIGHT_ARCHIVES, FLIGHT_LINES
from flightloom.streaming.airports import (
    DelayEpisodes,
    HourlyTraffic,
    SlidingArrivalDelay,
    WorstAirports,
)
from flightloom.streaming.flights import OverdueFlights, StatusBoard
from flightloom.streaming.job import StreamJob
from flightloom.streaming.landing import IncrementalIngest, LinesToEvents
from flightloom.streaming.messages import (
    ArrivalPredictions,
    CompletedFlights,
    FeedArchive,
)
from flightloom.workspace import make_unique_path


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inbox as a stream of archives and return the ingested flight rows."""
    return IncrementalIngest(spark, make_unique_path(spark, "ingest-stream")).run(
        FLIGHT_ARCHIVES.stream(spark, data_dir)
    )


def stream_lines_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stream of raw lines to events and return each with its source file and line number."""
    job = LinesToEvents(
        spark, make_unique_path(spark, "event-stream"), inputs.airports(spark, data_dir)
    )
    events = job.run(FLIGHT_LINES.stream(spark, data_dir))
    return events.select("file_path", "line_no", "event", "notify_time", "event_data")


def stream_feed_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the deduplicated feed and return each message with its delivery lag."""
    return _run_on_feed(FeedArchive, spark, data_dir).select(
        "message_id",
        "event",
        "notify_time",
        *FLIGHT_KEY,
        "dest",
        "event_day",
        "lag_seconds",
        "is_late"
    )


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly departures and arrivals per airport."""
    return _run_on_feed(HourlyTraffic, spark, data_dir).drop("day")


def stream_sliding_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's arrival delay over a one-hour window that slides every five minutes."""
    return _run_on_feed(SlidingArrivalDelay, spark, data_dir).drop("day")


def stream_completed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched departure and arrival messages with their gate-to-gate time."""
    return _run_on_feed(CompletedFlights, spark, data_dir).select(
        "departed_id",
        "arrived_id",
        *FLIGHT_KEY,
        "departed_at",
        "arrived_at",
        "gate_minutes",
        "minutes_made_up"
    )


def stream_flight_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status of each flight."""
    return _run_on_feed(StatusBoard, spark, data_dir)


def stream_delay_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's episodes of delayed departures."""
    return _run_on_feed(DelayEpisodes, spark, data_dir)


def stream_overdue_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departed flights whose arrival message was not received by the due time."""
    return _run_on_feed(OverdueFlights, spark, data_dir)


def stream_worst_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five airports by departure delay for each hour."""
    return _run_on_feed(WorstAirports, spark, data_dir).drop("day")


def stream_predict_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an arrival delay model on the reports and score every departure in the feed."""
    job = ArrivalPredictions(spark, make_unique_path(spark, "predictions"))
    job.train_once(inputs.current_flights(spark, data_dir))
    return job.run(EVENT_FEED.stream(spark, data_dir)).drop("fl_date")


def _run_on_feed(job: type[StreamJob], spark: SparkSession, data_dir: str) -> DataFrame:
    return job(spark, make_unique_path(spark, job.__name__)).run(
        EVENT_FEED.stream(spark, data_dir)
    )
