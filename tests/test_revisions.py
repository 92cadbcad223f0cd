"""Tests for previewing and ingesting revised source files (pieces) and refreshing their events."""

import datetime

import pytest
from pyspark.sql import DataFrameWriter

from flightloom.audits.queries import revision_diff
from flightloom.layout import FLIGHT_FIELDS, FLIGHT_KEY, HEADER
from flightloom.plans import queries
from flightloom.plans.event_refresh import RefreshableEventTable
from flightloom.plans.pieces import (
    as_pieces,
    land_pieces,
    land_unvalidated,
    piece_table,
    upsert_and_summarize,
)
from flightloom.sources.tables import (
    AIRPORT_LINES,
    FLIGHT_ARCHIVES,
    FLIGHT_LINES,
    ZONE_VERTICES,
)
from flightloom.sql_forms import build_duckdb_sql
from tests import plain_ingest
from tests.builders import (
    make_airport_tables,
    make_flight_archive,
    get_file_mtimes,
    make_flight_line,
    create_df,
    number_lines,
    read_stored_rows,
    unreadable,
    utc,
    write_tables,
    zip_bytes,
)
from tests.compare import assert_same_rows, collect_rows, run_sql

FLIGHT_LINE = make_flight_line()
DAILY_TOTALS_SQL = f"""
SELECT fl_date, event, count(*), min(notify_time), max(notify_time), sum(dep_delay), sum(arr_delay),
       sum(length(event_data))::BIGINT
FROM ({build_duckdb_sql("events_to_table")}) GROUP BY ALL
"""


def inbox(spark, archives: dict[str, bytes]):
    return create_df(
        spark,
        FLIGHT_ARCHIVES,
        [(path, utc("2016-01-01"), content) for path, content in archives.items()],
    )


def land_files(spark, table_dir, files: dict[str, list[str]]):
    pieces = piece_table(spark, str(table_dir))
    lines = [
        row
        for name, file_lines in files.items()
        for row in number_lines([HEADER, *file_lines], f"{name}.csv")
    ]
    pieces.overwrite(as_pieces(create_df(spark, FLIGHT_LINES, lines)))
    return pieces


@pytest.fixture
def old_pieces(any_data):
    return plain_ingest.group_lines_by_stem(read_stored_rows(FLIGHT_LINES, any_data))


@pytest.fixture
def new_pieces(any_data):
    return plain_ingest.reference_backfill(read_stored_rows(FLIGHT_ARCHIVES, any_data))[
        1
    ]


@pytest.fixture
def totals_of(any_data, tmp_path_factory):
    """Return a function that computes daily event totals in SQL from lines grouped by file stem."""
    airport_tables = {
        table.name: read_stored_rows(table, any_data)
        for table in (AIRPORT_LINES, ZONE_VERTICES)
    }

    def compute_daily_totals(lines_by_stem: dict[str, list[str]]) -> list[tuple]:
        lines = [
            row
            for stem, file_lines in lines_by_stem.items()
            for row in number_lines(file_lines, stem)
        ]
        data_dir = write_tables(
            tmp_path_factory.mktemp("rebuilt"), flight_lines=lines, **airport_tables
        )
        return collect_rows(run_sql(DAILY_TOTALS_SQL, data_dir))

    return compute_daily_totals


def test_revision_replaces_only_matching_source_file(spark, tmp_path):
    pieces = land_files(
        spark,
        tmp_path,
        {
            "201501-a": [FLIGHT_LINE],
            "201502-a": [FLIGHT_LINE, FLIGHT_LINE],
            "201502-b": [FLIGHT_LINE],
            "notes": [],
        },
    )
    january_mtimes = get_file_mtimes(tmp_path / "ym=201501")
    archives = inbox(
        spark,
        {
            "201501-a.zip": make_flight_archive(),
            "201502-a.zip": make_flight_archive(""),
            "201503-a.zip": make_flight_archive(FLIGHT_LINE),
        },
    )
    assert_same_rows(
        upsert_and_summarize(archives, pieces),
        [
            ("201501-a", "201501", "kept", 1, 1, len(FLIGHT_LINE)),
            ("201502-a", "201502", "replaced", 2, 0, 0),
            ("201502-b", "201502", "kept", 1, 1, len(FLIGHT_LINE)),
            ("201503-a", "201503", "added", 0, 1, len(FLIGHT_LINE)),
            ("notes", None, "kept", 0, 0, 0),
        ],
    )
    first_run_rows = collect_rows(pieces.read())
    land_pieces(archives, pieces)
    assert_same_rows(pieces.read(), first_run_rows)
    assert get_file_mtimes(tmp_path / "ym=201501") == january_mtimes


def test_empty_zip_member_clears_month_partition_in_unvalidated_ingest(spark, tmp_path):
    pieces = land_files(spark, tmp_path, {"201501-b": [FLIGHT_LINE], "201502-a": []})
    archives = inbox(
        spark,
        {
            "1/201501-a.zip": make_flight_archive(FLIGHT_LINE),
            "2/201501-a.zip": zip_bytes(("x_ONTIME.csv", "")),
        },
    )
    assert_same_rows(
        land_unvalidated(archives, pieces), [("201502", "201502-a", 1, HEADER)]
    )


def test_retry_of_interrupted_refresh_deletes_stale_events_from_other_months(
    spark, tmp_path, airports
):
    december, january, march = (
        make_flight_line(fl_date=date)
        for date in ("2014-12-31", "2015-01-05", "2015-03-01")
    )
    pieces = land_files(
        spark,
        tmp_path / "pieces",
        {"201501-a": [december, january], "201503-a": [march]},
    )
    events = RefreshableEventTable(pieces, airports, str(tmp_path / "events"))
    events.rebuild()
    march_mtimes = get_file_mtimes(tmp_path / "events" / "ym=201503")
    revision = inbox(spark, {"201501-a.zip": make_flight_archive(january, january)})
    land_pieces(revision, pieces)
    for _ in range(2):
        events.refresh(revision)
        counts = events.table.read().groupBy("fl_date").count()
        assert_same_rows(
            counts, [(datetime.date(2015, 1, 5), 4), (datetime.date(2015, 3, 1), 2)]
        )
    assert get_file_mtimes(tmp_path / "events" / "ym=201503") == march_mtimes


def test_refresh_prunes_unaffected_partitions_and_ignores_superseded_archive(
    spark, tmp_path, airports
):
    pieces = land_files(
        spark,
        tmp_path / "pieces",
        {
            "201501-a": [FLIGHT_LINE],
            "201503-a": [make_flight_line(fl_date="2015-03-01")],
        },
    )
    events = RefreshableEventTable(pieces, airports, str(tmp_path / "events"))
    events.rebuild()
    with unreadable(tmp_path / "pieces/ym=201503", tmp_path / "events/ym=201503"):
        events.refresh(
            inbox(
                spark,
                {"2/201501-a.zip": make_flight_archive(make_flight_line(fl_num="new"))},
            )
        )
    mtimes_before = [
        get_file_mtimes(partition_dir) for partition_dir in tmp_path.glob("*/ym=*")
    ]
    statuses = events.refresh(
        inbox(
            spark,
            {"1/201501-a.zip": make_flight_archive(make_flight_line(fl_num="old"))},
        )
    )
    assert collect_rows(statuses.select("status")) == [("superseded",)]
    assert [
        get_file_mtimes(partition_dir) for partition_dir in tmp_path.glob("*/ym=*")
    ] == mtimes_before
    assert_same_rows(
        events.table.read().select("fl_num").distinct(), [("new",), ("70",)]
    )


def test_rebuild_and_refresh_write_events_without_sorting(
    spark, tmp_path, airports, monkeypatch, capsys
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    sort_flags = []

    def spy_on_write(df):
        if "event_data" in df.columns:
            df.explain()
            # Spark adds an implicit sort unless a task can use enough concurrent output file writers.
            sort_flags.append(
                "Sort [" in capsys.readouterr().out or int(spark.conf.get(conf_key)) < 3
            )
        return DataFrameWriter(df)

    december = make_flight_line(fl_date="2014-12-31")
    march = make_flight_line(fl_date="2015-03-01")
    pieces = land_files(
        spark,
        tmp_path / "pieces",
        {"201501-a": [FLIGHT_LINE, december] * 9, "201501-b": [FLIGHT_LINE]},
    )
    events = RefreshableEventTable(pieces, airports, str(tmp_path / "events"))
    monkeypatch.setattr(type(airports), "write", property(spy_on_write))
    events.rebuild()
    events.refresh(
        inbox(
            spark,
            {"201501-b.zip": make_flight_archive(FLIGHT_LINE, march, FLIGHT_LINE)},
        )
    )
    assert sort_flags and not any(sort_flags)
    assert spark.conf.get(conf_key, None) is None
    assert_same_rows(
        events.table.read().groupBy("ym").count(),
        [("201412", 18), ("201501", 22), ("201503", 2)],
    )


def test_reingesting_revised_files_matches_python_reference(
    spark, any_data, old_pieces, new_pieces
):
    expected = []
    for stem, rows in {**old_pieces, **new_pieces}.items():
        outcome = (
            "kept"
            if stem not in new_pieces
            else "replaced" if stem in old_pieces else "added"
        )
        sizes = (len(old_pieces.get(stem, [])), len(rows), sum(map(len, rows)))
        expected.append((stem, plain_ingest.month(stem), outcome, *sizes))
    assert_same_rows(queries.reland_revised_files(spark, any_data), expected)


def test_revision_diff_matches_python_reference(
    spark, any_data, old_pieces, new_pieces
):
    def index_by_flight_key(rows):
        return {
            tuple(row.split(",")[FLIGHT_FIELDS.index(name)] for name in FLIGHT_KEY): row
            for row in rows
        }

    expected = []
    for stem in old_pieces.keys() & new_pieces.keys():
        before = index_by_flight_key(old_pieces[stem])
        after = index_by_flight_key(new_pieces[stem])
        for key in before.keys() | after.keys():
            old, new = before.get(key), after.get(key)
            if not (old and new):
                expected.append(
                    (stem, *key, "added" if new else "withdrawn", None, old, new)
                )
            elif old != new:
                changed_fields = [
                    name
                    for name, a, b in zip(FLIGHT_FIELDS, old.split(","), new.split(","))
                    if a != b
                ]
                expected.append(
                    (stem, *key, "changed", ",".join(changed_fields), old, new)
                )
    assert {row[5] for row in expected} == {"added", "withdrawn", "changed"}
    assert_same_rows(revision_diff(spark, any_data), expected)


def test_archives_to_event_table_matches_sql_totals(
    spark, any_data, new_pieces, totals_of
):
    assert_same_rows(
        queries.archives_to_event_table(spark, any_data), totals_of(new_pieces)
    )


def test_incremental_refresh_matches_full_rebuild(
    spark, any_data, old_pieces, new_pieces, totals_of
):
    before = {row[:2]: row[2] for row in totals_of(old_pieces)}
    after = {
        row[:2]: (row[2], row[4], row[6])
        for row in totals_of({**old_pieces, **new_pieces})
    }
    assert_same_rows(
        queries.refresh_event_table(spark, any_data),
        [
            (*key, before.get(key, 0), *after.get(key, (0, None, None)))
            for key in before.keys() | after.keys()
        ],
    )


def test_refresh_reads_unchanged_and_new_partitions_only_once(
    spark, tmp_path, events_opened
):
    february = make_flight_line(fl_date="2015-02-01")
    march = make_flight_line(fl_date="2015-03-01")
    lines = number_lines([FLIGHT_LINE] * 200, "201501-a.csv") + number_lines(
        [february], "201502-a.csv"
    )
    downloads = {
        "201502-a.zip": make_flight_archive(february, february),
        "201503-a.zip": make_flight_archive(*[march] * 200),
    }
    archives = [
        (path, utc("2016-01-01"), content) for path, content in downloads.items()
    ]
    data_dir = write_tables(
        tmp_path, flight_lines=lines, flight_archives=archives, **make_airport_tables()
    )
    totals = queries.refresh_event_table(spark, data_dir)
    assert_same_rows(
        totals.select("events_before", "events_after"),
        [(200, 200), (1, 2), (0, 200)] * 2,
    )
    assert sum(events_opened) < 900


@pytest.mark.parametrize(
    "revised, counts",
    [(False, [(2, 2), (1, 1), (1, 1)]), (True, [(2, 3), (1, 0), (1, 1)])],
)
def test_refresh_totals_for_emptied_and_extended_partitions_with_malformed_lines(
    spark, tmp_path, revised, counts
):
    dates = [datetime.date(2015, month, 5) for month in (1, 2, 3)]
    january, february, march = (
        make_flight_line(fl_date=str(date), arr_time="") for date in dates
    )
    lines = number_lines([january, None, ""], "201501-a.csv") * 2 + [
        ("201502-a.csv", 1, february),
        (None, None, march),
    ]
    archives = (
        [("201502-a.zip", utc("2016-01-01"), make_flight_archive(january))]
        if revised
        else []
    )
    data_dir = write_tables(
        tmp_path, flight_lines=lines, flight_archives=archives, **make_airport_tables()
    )
    totals = queries.refresh_event_table(spark, data_dir).select(
        "fl_date", "events_before", "events_after"
    )
    assert_same_rows(totals, [(date, *pair) for date, pair in zip(dates, counts)])
