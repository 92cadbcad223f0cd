"""Tests for cluster assumptions: shared storage, task retries and executors without the package installed."""

import subprocess
import sys
from unittest.mock import Mock

import pytest
from pyspark import TaskContext, cloudpickle

from flightloom.plans.event_generation import write_events
from flightloom.plans.flight_tables import build_report_history
from flightloom.plans.pieces import land_pieces, piece_table
from flightloom.sources import zips
from flightloom.sources.tables import FLIGHT_ARCHIVES, FLIGHT_LINES, ONTIME_REPORTS
from flightloom.workspace import make_unique_path, get_shared_folder
from tests import plain_ingest
from tests.builders import read_stored_rows, zip_bytes
from tests.compare import assert_matches_sql, assert_same_rows


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = checkpoint_dir
    return spark


def fail_first_attempt(df):
    """Return the same rows, but make each task's first attempt fail after emitting its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_events_are_written_exactly_once_on_task_retry(
    spark, tmp_path, awkward_data, airports
):
    lines = fail_first_attempt(FLIGHT_LINES.read(spark, awkward_data).repartition(4))
    outputs = write_events(lines, airports, str(tmp_path))
    assert_matches_sql(outputs.events, "sink_events_text", awkward_data)
    assert_matches_sql(outputs.rejected, "rejected_flight_lines", awkward_data)


def test_archives_are_ingested_exactly_once_on_task_retry(spark, tmp_path, small_data):
    pieces = piece_table(spark, str(tmp_path))
    land_pieces(
        fail_first_attempt(FLIGHT_ARCHIVES.read(spark, small_data).repartition(4)),
        pieces,
    )
    _, landed = plain_ingest.reference_backfill(
        read_stored_rows(FLIGHT_ARCHIVES, small_data)
    )
    actual_df = pieces.read().filter("line_no > 1").select("stem", "line_text")
    assert_same_rows(
        actual_df, [(stem, line) for stem in landed for line in landed[stem]]
    )


def test_report_history_is_correct_on_task_retry(spark, awkward_data):
    history = build_report_history(
        fail_first_attempt(ONTIME_REPORTS.read(spark, awkward_data))
    )
    assert_matches_sql(history, "flight_report_history", awkward_data)


def test_work_paths_are_unique_and_under_shared_folder(spark):
    assert make_unique_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert make_unique_path(spark, "job") != make_unique_path(spark, "job")


def test_configured_shared_folder_is_set_as_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs:///shared/")
    assert get_shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_only_local_session_falls_back_to_temp_dir():
    assert get_shared_folder(make_mock_session("local[2]", None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session("yarn", None))


def test_task_code_runs_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        (zips._read_archive, zip_bytes(("a.csv", "one line")))
    )
    script = """
import pickle, sys
sys.modules["flightloom"] = None
read, content = pickle.load(sys.stdin.buffer)
print(next(read(content, "*", 100))["text"])
"""
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_task,
        cwd=tmp_path,
        capture_output=True,
    )
    assert result.stdout == b"one line\n", result.stderr
