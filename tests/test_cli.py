"""End-to-end CLI tests, from inbox ingestion to event generation."""

from flightloom.cli import main
from flightloom.layout import HEADER
from flightloom.sources.tables import (
    AIRPORT_LINES,
    FLIGHT_ARCHIVES,
    LANDED_FILES,
    ZONE_VERTICES,
)
from tests.builders import make_flight_archive, make_flight_line, write_inbox
from tests.compare import assert_same_rows


def test_ingests_next_month_and_generates_events(spark, tmp_path, airport_data):
    inbox = write_inbox(
        tmp_path / "inbox",
        {
            f"20150{month}.zip": make_flight_archive(make_flight_line())
            for month in (1, 2, 3)
        },
    )
    already_landed_dir = write_inbox(tmp_path / "earlier", {"20151.csv": b""})
    main(
        [
            "ingest",
            "--inbox",
            inbox,
            "--landing",
            f"{tmp_path}/landing",
            "--landed-elsewhere",
            already_landed_dir,
        ]
    )
    assert [path.name for path in tmp_path.glob("landing/ym=*")] == ["ym=201502"]
    airport_args = [
        "--airports",
        AIRPORT_LINES.path(airport_data),
        "--zones",
        ZONE_VERTICES.path(airport_data),
    ]
    main(
        [
            "events",
            *airport_args,
            "--flights",
            f"{tmp_path}/landing",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.text(f"{tmp_path}/out/all_events").count() == 2


def test_next_month_ignores_non_flight_files_in_storage_listing(
    spark, tmp_path, sample_data
):
    inbox = FLIGHT_ARCHIVES.path(sample_data)
    listing = LANDED_FILES.path(sample_data)
    main(
        [
            "ingest",
            "--inbox",
            inbox,
            "--landing",
            str(tmp_path),
            "--landed-elsewhere",
            listing,
        ]
    )
    assert [path.name for path in tmp_path.glob("ym=*")] == ["ym=201601"]


def test_renamed_column_passes_quick_ingest_and_is_recovered_by_alias(spark, tmp_path):
    inbox = write_inbox(
        tmp_path / "inbox",
        {
            "201501.zip": make_flight_archive(
                make_flight_line(), header=HEADER + "_MILES"
            )
        },
    )
    main(["quick-ingest", "--inbox", inbox, "--landing", f"{tmp_path}/quick"])
    assert spark.read.parquet(f"{tmp_path}/quick").count() == 2
    main(
        [
            "recover",
            "--inbox",
            inbox,
            "--staging",
            f"{tmp_path}/staged",
            "--alias",
            "DISTANCE_MILES",
            "DISTANCE",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/staged/current").select("line_text"),
        [(make_flight_line(),)],
    )


def test_validate_includes_zero_byte_files(spark, tmp_path, capsys):
    folder = write_inbox(
        tmp_path,
        {
            "a b/201501.csv": f"{HEADER}\n{make_flight_line()}".encode(),
            "201502.csv": b"",
        },
    )
    main(["validate", "--flights", folder])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|ok|1|" in stdout and "|unexpected_format|1|" in stdout


def test_refresh_matches_full_event_generation(spark, tmp_path, airport_data):
    inbox = write_inbox(
        tmp_path / "inbox", {"201501-a.zip": make_flight_archive(make_flight_line())}
    )
    airport_args = [
        "--airports",
        AIRPORT_LINES.path(airport_data),
        "--zones",
        ZONE_VERTICES.path(airport_data),
    ]
    main(
        [
            "refresh",
            *airport_args,
            "--inbox",
            inbox,
            "--pieces",
            f"{tmp_path}/pieces",
            "--events",
            f"{tmp_path}/events",
        ]
    )
    main(
        [
            "events",
            *airport_args,
            "--pieces",
            f"{tmp_path}/pieces",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    refreshed = spark.read.parquet(f"{tmp_path}/events").select("event_data")
    assert refreshed.count() == 2
    assert_same_rows(refreshed, spark.read.text(f"{tmp_path}/out/all_events"))


def test_named_query_writes_its_result(spark, tmp_path, small_data):
    main(
        [
            "query",
            "delay_threshold_table",
            "--data",
            small_data,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 61
