"""Tests that streaming jobs match batch results across out-of-order input, micro-batches, restarts and replays."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name

from flightloom.sources.files import stream_archives
from flightloom.sources.tables import (
    BATCH_BYTES_SETTING,
    EVENT_FEED,
    FLIGHT_ARCHIVES,
    FLIGHT_LINES,
    ONTIME_REPORTS,
)
from flightloom.sql_forms import build_duckdb_sql
from flightloom.streaming import queries
from flightloom.streaming.airports import (
    DelayEpisodes,
    HourlyTraffic,
    SlidingArrivalDelay,
    WorstAirports,
)
from flightloom.streaming.flights import OverdueFlights, StatusBoard
from flightloom.streaming.landing import IncrementalIngest, LinesToEvents
from flightloom.streaming.messages import (
    ArrivalPredictions,
    CompletedFlights,
    FeedArchive,
)
from tests.builders import (
    arrow_table,
    make_flight_archive,
    make_flight_line,
    create_df,
    read_stored_rows,
    unreadable,
    utc,
    write_inbox,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows, run_sql

FEED_JOBS = {
    "stream_feed_to_table": FeedArchive,
    "stream_hourly_traffic": HourlyTraffic,
    "stream_sliding_arrival_delay": SlidingArrivalDelay,
    "stream_completed_flights": CompletedFlights,
    "stream_flight_status": StatusBoard,
    "stream_delay_episodes": DelayEpisodes,
    "stream_overdue_flights": OverdueFlights,
    "stream_worst_airports": WorstAirports,
}


class IncrementalJobRunner:
    """Appends one file at a time to a source table, restarting the job from its checkpoint after each."""

    def __init__(self, spark, folder, table, job_class, *job_args):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.new_job = lambda: job_class(spark, str(folder / "job"), *job_args)
        self.files = folder / f"{table.name}.parquet"
        self.files.mkdir()

    def deliver(self, rows):
        pq.write_table(
            arrow_table(self.table, rows),
            self.files / f"{len(list(self.files.iterdir()))}.parquet",
        )
        return self.run()

    def run(self):
        return self.new_job().run(self.table.stream(self.spark, str(self.folder)))

    def replay_last_batch(self):
        """Delete the last commit log entry and restart, so Spark treats that batch as interrupted and reruns it."""
        commits_dir = self.folder / "job" / "checkpoint" / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()
        return self.run()


def make_message(message_id, event, notify_time, received_at=None, **overrides):
    flight = dict(
        fl_date=utc("2016-04-04").date(),
        unique_carrier="Q1",
        fl_num="1",
        origin="EAS",
        dest="WES",
    )
    timestamps = {
        "notify_time": utc(notify_time),
        "received_at": utc(received_at or notify_time),
    }
    return {
        "message_id": message_id,
        "event": event,
        **timestamps,
        **flight,
        **overrides,
    }


def split_alternating_rows(rows):
    random.Random(3).shuffle(rows)
    return rows[::2], rows[1::2]


@pytest.mark.parametrize("name", FEED_JOBS)
def test_feed_job_matches_sql_after_restart_and_replay(
    spark, tmp_path, awkward_data, name
):
    runner = IncrementalJobRunner(spark, tmp_path, EVENT_FEED, FEED_JOBS[name])
    for batch in split_alternating_rows(read_stored_rows(EVENT_FEED, awkward_data)):
        runner.deliver(batch)
    expected = run_sql(build_duckdb_sql(name), awkward_data)
    assert expected.num_rows
    assert_same_rows(
        runner.replay_last_batch().select(*expected.column_names), expected
    )


def test_overdue_alert_is_raised_as_time_advances_and_resolved_on_arrival(
    spark, tmp_path
):
    runner = IncrementalJobRunner(spark, tmp_path, EVENT_FEED, OverdueFlights)
    schedule = {
        "crs_dep_time": utc("2016-04-04 10:00"),
        "crs_arr_time": utc("2016-04-04 11:00"),
    }
    assert runner.deliver(
        [make_message(1, "departed", "2016-04-04 10:10", **schedule)]
    ).isEmpty()
    other_flight = make_message(
        2, "arrived", "2016-04-05 01:00", fl_date=utc("2016-04-05").date()
    )
    assert collect_rows(
        runner.deliver([other_flight]).select("due_at", "resolved_at")
    ) == [(utc("2016-04-04 11:40"), None)]
    alerts = runner.deliver(
        [make_message(3, "arrived", "2016-04-04 11:10", "2016-04-05 02:00")]
    )
    assert collect_rows(alerts.select("resolved_at")) == [(utc("2016-04-05 02:00"),)]


def test_correction_retracts_departure_from_original_day(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, EVENT_FEED, WorstAirports)
    runner.deliver([make_message(1, "departed", "2016-04-04 23:50", dep_delay=20.0)])
    ranking = runner.deliver(
        [make_message(2, "departed", "2016-04-05 00:10", dep_delay=40.0)]
    )
    assert collect_rows(ranking.drop("day")) == [
        (utc("2016-04-05 00:00"), 1, "EAS", 1, 40.0)
    ]


def test_overdue_batch_prunes_old_alert_and_future_due_day_partitions(spark, tmp_path):
    def make_departure(number, day, scheduled_arrival):
        schedule = {
            "crs_dep_time": utc(f"{day} 10:00"),
            "crs_arr_time": utc(scheduled_arrival),
        }
        return make_message(
            number,
            "departed",
            f"{day} 10:00",
            fl_num=str(number),
            fl_date=utc(day).date(),
            **schedule,
        )

    runner = IncrementalJobRunner(spark, tmp_path, EVENT_FEED, OverdueFlights)
    scheduled_arrivals = {
        "2016-04-01": "2016-04-01 11:00",
        "2016-04-03": "2016-04-20 11:00",
        "2016-04-04": "2016-04-04 11:00",
    }
    runner.deliver(
        [
            make_departure(number, *flight)
            for number, flight in enumerate(scheduled_arrivals.items())
        ]
    )
    with unreadable(
        tmp_path / "job/table/fl_date=2016-04-01",
        max(tmp_path.glob("job/waiting/due_day=*")),
    ):
        runner.deliver([make_departure(3, "2016-04-06", "2016-04-06 11:00")])
    assert_same_rows(runner.new_job().result().select("fl_num"), [("0",), ("2",)])


def test_feed_archive_deduplicates_messages_and_keeps_late_data(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, EVENT_FEED, FeedArchive)
    recent = make_message(1, "departed", "2016-04-08 12:00")
    runner.deliver([recent, recent])
    assert_same_rows(
        runner.deliver([recent, make_message(2, "arrived", "2001-01-01")]).select(
            "message_id"
        ),
        [(1,), (2,)],
    )


def test_backlog_processed_in_multiple_micro_batches_matches_sql(
    spark, tmp_path, awkward_data
):
    session = spark.newSession()
    EVENT_FEED.read(spark, awkward_data).repartition(3).write.parquet(
        EVENT_FEED.path(str(tmp_path))
    )
    session.conf.set(BATCH_BYTES_SETTING, "1")
    hourly_traffic = queries.stream_hourly_traffic(session, str(tmp_path))
    assert_matches_sql(hourly_traffic, "stream_hourly_traffic", awkward_data)
    job_dir = Path(urlparse(hourly_traffic.inputFiles()[0]).path).parents[2]
    assert len(list(job_dir.glob("checkpoint/commits/[0-9]*"))) == 3


def test_skewed_flight_key_is_joined_across_multiple_tasks(spark, tmp_path):
    departures = [
        make_message(number, "departed", "2016-04-04 10:00") for number in range(2000)
    ]
    arrivals = [
        make_message(-number, "arrived", "2016-04-04 12:00") for number in range(1, 31)
    ]
    pairs = IncrementalJobRunner(spark, tmp_path, EVENT_FEED, CompletedFlights).deliver(
        departures + arrivals
    )
    rows_per_task = [
        count for _, count in collect_rows(pairs.groupBy(input_file_name()).count())
    ]
    assert (
        sum(rows_per_task) == pairs.distinct().count() == 60_000
        and len(rows_per_task) > 2
    )


def test_join_state_uses_nine_salt_buckets_and_narrow_rows(spark, tmp_path):
    rows = [
        make_message(n, event, "2016-04-04 10:00")
        for n, event in enumerate(["departed", "arrived"] * 20)
    ]
    feed = EVENT_FEED.stream(spark, write_tables(tmp_path, event_feed=rows))
    CompletedFlights(spark, f"{tmp_path}/job").run(feed)
    for side in ("left", "right"):
        state = spark.read.format("statestore").load(
            f"{tmp_path}/job/checkpoint", operatorId=0, joinSide=side
        )
        assert len(state.select("value.*").columns) <= 6
        assert state.select("key").distinct().count() == 9


def test_join_keys_with_special_characters_match_exactly_and_nulls_never_match(
    spark, tmp_path
):
    # These codes are synthetic.
    edge_case_keys = [
        ("a,b", "c", "d"),
        ("a", "b,c", "d"),
        ("a%2Cb", "c", "d"),
        ("", "", ""),
        ("%25", " é\n", ",%"),
    ]
    null_keys = [(None, "", ""), ("", None, ""), ("", "", None)]
    rows = [
        make_message(
            sign * number,
            event,
            "2016-04-04 10:00",
            unique_carrier=carrier,
            fl_num=fl_num,
            origin=origin,
        )
        for number, (carrier, fl_num, origin) in enumerate(
            edge_case_keys + null_keys, 1
        )
        for sign, event in ((1, "departed"), (-1, "arrived"))
    ]
    pairs = IncrementalJobRunner(spark, tmp_path, EVENT_FEED, CompletedFlights).deliver(
        rows * 2
    )
    assert_same_rows(
        pairs.select(
            "departed_id",
            "arrived_id",
            "unique_carrier",
            "fl_num",
            "origin",
            "minutes_made_up",
        ),
        [(number, -number, *key, None) for number, key in enumerate(edge_case_keys, 1)],
    )


def test_state_stores_do_not_preallocate_disk_space(spark, tmp_path):
    def list_manifests() -> set[Path]:
        local_dir = spark._jvm.org.apache.spark.util.Utils.getLocalDir(
            spark.sparkContext._jsc.sc().conf()
        )
        return set(Path(local_dir).rglob("MANIFEST-*"))

    existing_manifests = list_manifests()
    IncrementalJobRunner(spark, tmp_path, EVENT_FEED, CompletedFlights).deliver(
        [make_message(1, "departed", "2016-04-04 10:00")]
    )
    assert (
        max(
            path.stat().st_blocks * 512
            for path in list_manifests() - existing_manifests
        )
        < 1 << 20
    )


def test_predictions_reuse_saved_model_after_restart(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, EVENT_FEED, ArrivalPredictions)
    departures = [
        make_message(n, "departed", "2016-04-04 10:00", dep_delay=30.0) for n in (1, 2)
    ]
    for minutes_made_up, batch in ((5, departures[:1]), (50, departures)):
        training_rows = [
            {"dep_delay": delay, "arr_delay": delay - minutes_made_up, "distance": 700}
            for delay in range(60)
        ]
        runner.new_job().train_once(create_df(spark, ONTIME_REPORTS, training_rows))
        predictions = runner.deliver(batch)
    predicted_delays = dict(
        collect_rows(predictions.select("message_id", "predicted_arr_delay"))
    )
    assert predictions.count() == 2
    assert predicted_delays == pytest.approx({1: 25, 2: 25}, abs=0.01)


def test_lines_are_converted_to_events_exactly_once(
    spark, tmp_path, awkward_data, airports
):
    runner = IncrementalJobRunner(
        spark, tmp_path, FLIGHT_LINES, LinesToEvents, airports
    )
    for batch in split_alternating_rows(read_stored_rows(FLIGHT_LINES, awkward_data)):
        runner.deliver(batch)
    assert_matches_sql(
        runner.replay_last_batch().drop("file_path", "line_no"),
        "events_to_table",
        awkward_data,
    )
    assert_matches_sql(
        runner.new_job().rejected.read().drop("batch_id"),
        "rejected_flight_lines",
        awkward_data,
    )


def test_only_newer_valid_archive_replaces_ingested_file(spark, tmp_path):
    old_line = make_flight_line(fl_num="1")
    new_line = make_flight_line(fl_num="2")
    runner = IncrementalJobRunner(spark, tmp_path, FLIGHT_ARCHIVES, IncrementalIngest)
    runner.deliver(
        [
            (f"1/201501-{suffix}.zip", utc("2015-02-10"), make_flight_archive(old_line))
            for suffix in "abc"
        ]
    )
    runner.deliver(
        [
            (
                "2/201501-a.zip",
                utc("2015-02-10"),
                make_flight_archive(new_line, new_line),
            ),
            ("2/201501-b.zip", utc("2015-02-09"), make_flight_archive(new_line)),
            ("2/201501-c.zip", utc("2015-02-11"), make_flight_archive()),
        ]
    )
    assert_same_rows(
        runner.replay_last_batch().drop("ym"),
        [
            ("201501-a", new_line),
            ("201501-a", new_line),
            ("201501-b", old_line),
            ("201501-c", old_line),
        ],
    )
    assert_same_rows(
        runner.new_job().statuses.read().select("batch_id", "status"),
        [
            *[(0, "landed")] * 3,
            (1, "landed"),
            (1, "superseded"),
            (1, "data_unavailable"),
        ],
    )


def test_restart_reads_only_new_zip_files(spark, tmp_path):
    for name in ("first/201501.zip", "second/201502.zip"):
        inbox = write_inbox(
            tmp_path / "inbox", {name: make_flight_archive(make_flight_line())}
        )
        job = IncrementalIngest(spark, str(tmp_path / "job"))
        landed = job.run(stream_archives(spark, inbox))
    assert_same_rows(landed.select("ym"), [("201501",), ("201502",)])
    assert_same_rows(
        job.statuses.read().select("batch_id", "stem"), [(0, "201501"), (1, "201502")]
    )


def test_zero_byte_download_is_reported_once(spark, tmp_path):
    for name, content in (
        ("201501.zip", b""),
        ("201502.ZIP", make_flight_archive(make_flight_line())),
    ):
        inbox = write_inbox(tmp_path / "inbox", {name: content})
        job = IncrementalIngest(spark, str(tmp_path / "job"), inbox)
        job.run(stream_archives(spark, inbox))
    assert_same_rows(
        job.statuses.read().select("stem", "status"),
        [("201501", "unreadable"), ("201502", "landed")],
    )
