"""Tests for monthly ingestion: file-based scenarios and full inboxes checked against a pure-Python reference."""

from collections import Counter

import pytest

from flightloom.layout import HEADER
from flightloom.plans import queries, stages
from flightloom.plans.ingest import (
    RejectedArchivesError,
    backfill,
    catch_up,
    ingest,
    status_table,
)
from flightloom.sinks.landing import LandingZone
from flightloom.sources.tables import FLIGHT_ARCHIVES, FLIGHT_LINES
from flightloom.streaming.queries import ingest_incremental
from tests import plain_ingest
from tests.builders import (
    make_flight_archive,
    get_file_mtimes,
    make_flight_line,
    read_stored_rows,
    write_inbox,
)
from tests.compare import assert_same_rows, collect_rows

FIRST, SECOND, THIRD = (make_flight_line(fl_num=fl_num) for fl_num in "123")


@pytest.fixture
def zone(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "landing"))


@pytest.fixture
def archives(any_data):
    return read_stored_rows(FLIGHT_ARCHIVES, any_data)


def test_landed_files_contain_header_and_unmodified_lines(spark, tmp_path, zone):
    special_chars_line = make_flight_line(
        fl_date="#day", carrier=" a\\b ", origin="\0é\t"
    )
    inbox = write_inbox(
        tmp_path / "inbox",
        {
            "20151.zip": make_flight_archive(
                special_chars_line, special_chars_line, "short", HEADER
            )
        },
    )
    status_df = ingest(spark, inbox, zone.folder, "2015", "01")
    assert collect_rows(
        status_df.select("ym", "status", "rows_landed", "rows_dropped")
    ) == [("201501", "landed", 2, 2)]
    assert [path.read_text() for path in tmp_path.glob("landing/ym=201501/*.csv")] == [
        f"{HEADER}\n{special_chars_line}\n{special_chars_line}\n"
    ]


def test_ingest_overwrites_only_target_month_partition(spark, tmp_path, zone):
    monthly_archives = {
        "201501-a.zip": make_flight_archive(FIRST),
        "201502-a.zip": make_flight_archive(SECOND),
    }
    backfill(spark, write_inbox(tmp_path / "old", monthly_archives), zone.folder)
    january_mtimes = get_file_mtimes(tmp_path / "landing" / "ym=201501")
    inbox = write_inbox(
        tmp_path / "new",
        {
            "201501-b.zip": make_flight_archive(THIRD),
            "201502-b.zip": make_flight_archive(THIRD),
        },
    )
    inbox_mtimes = get_file_mtimes(tmp_path / "new")
    for _ in range(2):
        ingest(spark, inbox, zone.folder, 2015, 2)
        assert_same_rows(zone.flight_rows(), [("201501", FIRST), ("201502", THIRD)])
    assert get_file_mtimes(tmp_path / "landing" / "ym=201501") == january_mtimes
    assert get_file_mtimes(tmp_path / "new") == inbox_mtimes


def test_invalid_archives_leave_landing_zone_unchanged(spark, tmp_path, zone):
    ingest(
        spark,
        write_inbox(tmp_path / "old", {"201501-a.zip": make_flight_archive(FIRST)}),
        zone.folder,
        "",
        None,
    )
    mtimes_before = get_file_mtimes(tmp_path / "landing")
    invalid_archives = {
        "201501-a.zip": b"no archive",
        "201501-b.zip": make_flight_archive(),
        "201501-c.zip": make_flight_archive(THIRD, header="DAY"),
    }
    status_df = ingest(
        spark, write_inbox(tmp_path / "new", invalid_archives), zone.folder, 2015, 1
    )
    assert_same_rows(
        status_df.select("status"),
        [("unreadable",), ("data_unavailable",), ("unexpected_format",)],
    )
    assert mtimes_before and get_file_mtimes(tmp_path / "landing") == mtimes_before


def test_catch_up_resumes_and_reprocesses_incomplete_partition(spark, tmp_path, zone):
    monthly_archives = {
        "201512.zip": make_flight_archive(""),
        "201601.zip": make_flight_archive(FIRST),
        "201603.zip": make_flight_archive(THIRD),
    }
    inbox = write_inbox(tmp_path / "inbox", monthly_archives)
    assert_same_rows(
        catch_up(spark, inbox, zone.folder, first_month="201512"),
        [
            (1, "201512", "landed", 1, 1, 0),
            (2, "201601", "landed", 1, 1, 1),
            (3, "201602", "data_unavailable", 0, 0, 0),
        ],
    )
    (tmp_path / "landing" / "ym=201601" / "_SUCCESS").unlink()
    assert zone.flight_rows().isEmpty()
    write_inbox(tmp_path / "inbox", {"201602.zip": b"no archive"})
    assert_same_rows(
        catch_up(spark, inbox, zone.folder),
        [(1, "201601", "landed", 1, 1, 1), (2, "201602", "failed", 1, 0, 0)],
    )
    assert_same_rows(zone.flight_rows(), [("201601", FIRST)])


def test_strict_mode_allows_missing_data_but_rejects_invalid_header(
    spark, tmp_path, zone
):
    monthly_archives = {
        "201501.zip": make_flight_archive(),
        "201502.zip": make_flight_archive(FIRST),
        "201503.zip": make_flight_archive(THIRD, header="DAY"),
    }
    inbox = write_inbox(tmp_path / "inbox", monthly_archives)
    ingest(spark, inbox, zone.folder, strict=True)
    with pytest.raises(RejectedArchivesError, match="201503.zip: unexpected_format"):
        backfill(spark, inbox, zone.folder, strict=True)
    assert zone.months() == []


def test_status_table_preserves_other_months_and_unrelated_files(spark, tmp_path, zone):
    inbox = write_inbox(
        tmp_path / "inbox",
        {"201501.zip": make_flight_archive(FIRST), "201502.zip": make_flight_archive()},
    )
    catch_up(spark, inbox, zone.folder, status_folder=str(tmp_path))
    status_df = status_table(spark, str(tmp_path)).read()
    assert_same_rows(
        status_df.select("ym", "status"),
        [("201501", "landed"), ("201502", "data_unavailable")],
    )
    assert len(get_file_mtimes(tmp_path / "inbox")) == 2


def test_ingest_rejects_invalid_month(spark, tmp_path, zone):
    with pytest.raises(ValueError, match="no month 13"):
        ingest(spark, str(tmp_path), zone.folder, 2015, 13)


def test_unpacked_and_cleaned_lines_match_reference(spark, any_data, archives):
    members = {
        archive["archive_path"]: plain_ingest.read_zip_member(archive["zip_bytes"])
        for archive in archives
    }
    expected_lines = [
        (path, member[0], n, line)
        for path, member in members.items()
        if member
        for n, line in enumerate(member[1], 1)
    ]
    assert_same_rows(queries.unpack_archives(spark, any_data), expected_lines)
    assert_same_rows(
        stages.clean_lines(spark, any_data),
        [
            (path, n, plain_ingest.clean_line(line), plain_ingest.clean_lightly(line))
            for path, _, n, line in expected_lines
        ],
    )


def test_statuses_match_reference(spark, any_data, archives):
    statuses, _ = plain_ingest.reference_backfill(archives)
    assert len({status for _, _, status, _, _ in statuses}) == 6
    assert_same_rows(queries.ingest_backfill(spark, any_data), statuses)


def test_sample_ingest_stops_at_first_month_without_data(spark, sample_data):
    statuses, landed_by_stem = plain_ingest.reference_backfill(
        read_stored_rows(FLIGHT_ARCHIVES, sample_data)
    )
    assert_same_rows(
        queries.ingest_next_month(spark, sample_data),
        [row for row in statuses if row[1] == "201601"],
    )
    archive_counts = Counter(row[1] for row in statuses)
    landed_file_counts = Counter(map(plain_ingest.month, landed_by_stem))
    row_counts = Counter(
        plain_ingest.month(stem)
        for stem in landed_by_stem
        for _ in landed_by_stem[stem]
    )
    outcomes = {
        "201601": "landed",
        "201602": "landed",
        "201603": "landed",
        "201604": "data_unavailable",
    }
    assert_same_rows(
        queries.ingest_until_current(spark, sample_data),
        [
            (
                n,
                ym,
                outcomes[ym],
                archive_counts[ym],
                landed_file_counts[ym],
                row_counts[ym],
            )
            for n, ym in enumerate(outcomes, 1)
        ],
    )


def test_landed_lines_match_reference(spark, any_data, archives):
    _, landed_by_stem = plain_ingest.reference_backfill(archives)
    expected_lines = [
        (plain_ingest.month(stem), stem, line)
        for stem in landed_by_stem
        for line in landed_by_stem[stem]
    ]
    for year, month in ((2015, 11), (2016, 2)):
        month_lines = [
            (ym, line) for ym, _, line in expected_lines if ym == f"{year}{month:02d}"
        ]
        assert_same_rows(
            queries.ingest_month(spark, any_data, year, month), month_lines
        )
    assert_same_rows(ingest_incremental(spark, any_data), expected_lines)


def test_unchecked_lines_match_reference(spark, any_data, archives):
    latest_lines_by_stem = {
        plain_ingest.stem(archive["archive_path"]): member[1]
        for archive in plain_ingest.sort_by_modified_time(archives)
        if plain_ingest.month(archive["archive_path"])
        if (member := plain_ingest.read_zip_member(archive["zip_bytes"], "ONTIME.csv"))
    }
    assert_same_rows(
        queries.ingest_unchecked(spark, any_data),
        [
            (plain_ingest.month(stem), stem, n, plain_ingest.clean_lightly(line))
            for stem, lines in latest_lines_by_stem.items()
            for n, line in enumerate(lines, 1)
        ],
    )


def test_landed_files_are_compacted_into_month_partitions(spark, any_data):
    expected = [
        (ym, row)
        for line in read_stored_rows(FLIGHT_LINES, any_data)
        if (ym := plain_ingest.month(line["file_path"]))
        for row in plain_ingest.flight_rows(
            [plain_ingest.clean_line(line["line_text"])]
        )
    ]
    assert_same_rows(stages.sink_month_partition(spark, any_data), expected)
