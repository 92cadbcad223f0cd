"""Tests for partitioned tables and the flight tables built on them."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, pmod

from flightloom.filesystem import move
from flightloom.layout import HEADER
from flightloom.operators import key_sets
from flightloom.operators.key_sets import KeySet
from flightloom.plans import inputs
from flightloom.plans.event_log import export_event_log
from flightloom.plans.flight_tables import (
    current_flights_table,
    load_flight_table,
    upsert_reports,
)
from flightloom.sinks import tables
from flightloom.sinks.tables import PartitionedTable
from flightloom.sources.tables import ONTIME_REPORTS
from tests.builders import (
    get_file_mtimes,
    make_flight_line,
    create_df,
    create_flight_lines_df,
)
from tests.compare import assert_matches_sql, assert_same_rows

SCHEMA = "ym string, id int, value string"
STORED_ROWS = [("201501", 1, "a"), ("201501", 2, "b"), ("201502", 3, "c")]


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA, "ym")
    assert table.read().isEmpty()
    table.overwrite(create_df(spark, SCHEMA, STORED_ROWS))
    return table


def test_upsert_rewrites_only_partitions_with_matching_keys(spark, tmp_path, table):
    february_mtimes = get_file_mtimes(tmp_path / "table" / "ym=201502")
    changes = [("201501", 1, "A"), ("201502", 4, "d"), ("201503", 5, "e")]
    table.upsert(create_df(spark, SCHEMA, changes), ["id"])
    assert (
        february_mtimes.items()
        < get_file_mtimes(tmp_path / "table" / "ym=201502").items()
    )
    table.upsert(create_df(spark, SCHEMA, changes), ["id"])
    assert_same_rows(table.read(), STORED_ROWS[1:] + changes)
    assert spark.read.parquet(table.folder).count() == 5
    assert not get_file_mtimes(tmp_path / "table" / tables.REWRITES_FOLDER)


def test_replace_clears_partition_when_all_rows_are_deleted(spark, table):
    table.replace(create_df(spark, "id int", [(3,)]), create_df(spark, SCHEMA, []))
    assert_same_rows(table.read(), STORED_ROWS[:2])


@pytest.mark.parametrize(
    "most_words, id_type", [(key_sets.MOST_WORDS, "int"), (1, "int"), (100, "bigint")]
)
def test_large_key_set_splits_rows_exactly_regardless_of_filter_saturation(
    spark, monkeypatch, most_words, id_type
):
    monkeypatch.setattr(key_sets, "MOST_WORDS", most_words)
    rows = [("201501", n % 900, "a") for n in range(1000)]
    null_key_rows = [(None, 0, "b"), ("201501", None, "c")]
    keys_df = create_df(
        spark,
        f"ym string, id {id_type}",
        [row[:2] for row in rows[::5] + null_key_rows],
    )
    key_set = KeySet.of(keys_df, limit_bytes=0)
    stored_df = create_df(spark, SCHEMA, rows + null_key_rows)
    assert_same_rows(key_set.matching(stored_df), rows[::5])
    assert_same_rows(
        key_set.others(stored_df), [row for row in rows if row[1] % 5] + null_key_rows
    )


def test_interrupted_partition_overwrite_is_recovered_without_duplicates(
    spark, tmp_path, table, monkeypatch
):
    def clear_partition_and_fail(*_):
        for path in (tmp_path / "table" / "ym=201501").iterdir():
            path.unlink()
        raise ConnectionError("stopped halfway")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(tables, "overwrite_partitions", clear_partition_and_fail)
        table.upsert(create_df(spark, SCHEMA, [("201501", 1, "A")]), ["id"])
    table.upsert(create_df(spark, SCHEMA, [("201501", 1, "AA")]), ["id"])
    table.recover()
    assert_same_rows(table.read(), [("201501", 1, "AA"), *STORED_ROWS[1:]])


def test_unmatched_rows_are_preserved_after_failure_between_moves(
    spark, table, monkeypatch
):
    def move_and_fail(*args):
        move(*args)
        raise ConnectionError("stopped halfway")

    rows_with_nulls = [("201502", None, "d"), ("201502", None, "d"), (None, 6, None)]
    table.append(create_df(spark, SCHEMA, [*rows_with_nulls, (None, 3, "e")]))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(tables, "move", move_and_fail)
        table.replace(
            create_df(spark, "id int", [(1,), (3,), (None,)]),
            create_df(spark, SCHEMA, [("201501", 1, "A")]),
        )
    for _ in range(2):
        table.recover()
        assert_same_rows(
            table.read(), [("201501", 1, "A"), STORED_ROWS[1], *rows_with_nulls]
        )


def test_report_upserts_are_order_independent_and_idempotent(
    spark, tmp_path, awkward_data
):
    reports = ONTIME_REPORTS.read(spark, awkward_data)
    table = current_flights_table(spark, str(tmp_path))
    for bucket in (2, 0, 1, 2):
        upsert_reports(reports.filter(pmod("report_id", lit(3)) == bucket), table)
    assert_matches_sql(table.read().drop("ym"), "upsert_flight_reports", awkward_data)


def test_typed_flights_are_partitioned_by_flight_month_and_overwritten_on_rerun(
    spark, tmp_path
):
    load_flight_table(create_flight_lines_df(spark, make_flight_line()), str(tmp_path))
    lines = create_flight_lines_df(
        spark, HEADER, make_flight_line(fl_date="2014-12-31"), ""
    )
    flights, dropped_count = load_flight_table(lines, str(tmp_path))
    assert_same_rows(flights.select("line_no", "ym"), [(2, "201412")])
    assert dropped_count == 2


def test_event_log_files_are_sorted_and_event_numbers_are_contiguous(
    spark, tmp_path, awkward_data
):
    event_log = export_event_log(
        inputs.load_current_events(spark, awkward_data), str(tmp_path)
    )
    event_numbers = []
    for path in tmp_path.glob("event_day=*/*.parquet"):
        file_event_numbers = pq.ParquetFile(path).read()["event_no"].to_pylist()
        assert file_event_numbers == sorted(file_event_numbers)
        event_numbers += file_event_numbers
    assert event_numbers and sorted(event_numbers) == list(
        range(1, event_log.count() + 1)
    )
