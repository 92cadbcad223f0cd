"""Tests for transforming raw lines into corrected flights and events, and for the job that writes them."""

import gzip
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error
from pyspark.sql.types import StructType

from flightloom.audits.times import repair_day_offsets
from flightloom.layout import EVENT_TABLE_SCHEMA, HEADER
from flightloom.operators.airports import build_airport_lookup
from flightloom.operators.events import expand_events
from flightloom.operators.flights import (
    build_corrected_flights,
    rejected_lines,
    validate_lines,
)
from flightloom.plans import event_generation
from flightloom.plans.event_generation import generate_events, write_events
from flightloom.plans.line_repair import retry_quarantine
from flightloom.sinks import staging
from flightloom.sources.tables import ZONE_VERTICES
from tests.builders import (
    make_airport_tables,
    get_file_mtimes,
    make_flight_line,
    create_flight_lines_df,
    utc,
)
from tests.compare import assert_same_rows, collect_rows

ROUTE = "2015-01-05,Q1,9,Q1,70,1,101,11,EAS,2,201,22,WES,2015-01-05 13:00:00,2015-01-05 12:55:00,-5.00"
AIRPORTS = "5.50,25.25,America/New_York,5.50,45.25,America/Los_Angeles"
CORRECTED = (
    f"{ROUTE},12.00,2015-01-05 13:07:00,2015-01-05 18:50:00,6.00,2015-01-05 19:00:00,2015-01-05 18:56:00,"
    f"-4.00,0.00,,0.00,2400.00,{AIRPORTS}"
)
DEPARTURE_EVENT = f"{ROUTE},,,,,2015-01-05 19:00:00,,,0.00,,,2400.00,{AIRPORTS},departed,2015-01-05 12:55:00"
ARRIVAL_EVENT = f"{CORRECTED},arrived,2015-01-05 18:56:00"


@pytest.fixture
def job_paths(tmp_path, airport_data):
    """Return the job's paths: a gzipped airport file, zone vertices, a glob for two flight files and an output folder."""
    airport_text = "\n".join(line for _, line in make_airport_tables()["airport_lines"])
    (tmp_path / "airports.csv.gz").write_bytes(gzip.compress(airport_text.encode()))
    (tmp_path / "201501.csv").write_text(f"{HEADER}\n{make_flight_line()}\n")
    (tmp_path / "201502.csv").write_text(
        f"{make_flight_line(dest_airport_seq_id='999')}\n"
    )
    return (
        f"{tmp_path}/airports.csv.gz",
        ZONE_VERTICES.path(airport_data),
        f"{tmp_path}/*.csv",
        f"{tmp_path}/out",
    )


def test_rerun_overwrites_text_outputs_with_expected_rows(spark, job_paths):
    generate_events(spark, *job_paths)
    outputs = generate_events(spark, *job_paths)
    assert_same_rows(outputs.flights, [(CORRECTED,)])
    assert_same_rows(outputs.events, [(DEPARTURE_EVENT,), (ARRIVAL_EVENT,)])
    assert_same_rows(outputs.rejected.select("reason"), [("header",), ("airport",)])


def test_event_table_is_created_overwritten_and_preserved_on_strict_failure(
    spark, job_paths
):
    generate_events(spark, *job_paths, "replaced_events")
    generate_events(spark, *job_paths, "replaced_events")
    with pytest.raises(Exception, match="unusable airport"):
        generate_events(spark, *job_paths, "replaced_events", strict=True)
    table = spark.table("replaced_events")
    assert table.schema == StructType.fromDDL(EVENT_TABLE_SCHEMA)
    assert_same_rows(
        table.select(
            "dep_airport_tzoffset", "arr_airport_tzoffset", "arr_delay", "event_data"
        ),
        [
            (-18000.0, -28800.0, None, DEPARTURE_EVENT),
            (-18000.0, -28800.0, -4.0, ARRIVAL_EVENT),
        ],
    )


def test_recreating_dropped_table_overwrites_stale_files_at_relative_path(
    spark, job_paths
):
    *sources, output_dir = job_paths
    for _ in range(2):
        generate_events(
            spark, *sources, os.path.relpath(output_dir), "forgotten_events"
        )
        spark.sql("DROP TABLE forgotten_events")
    assert spark.read.parquet(f"{output_dir}/event_table").count() == 2


def test_existing_table_definition_is_preserved(spark, tmp_path, job_paths):
    spark.sql(
        f"CREATE TABLE own ({EVENT_TABLE_SCHEMA}) USING orc PARTITIONED BY (event) LOCATION '{tmp_path}/own'"
    )
    assert_same_rows(
        generate_events(spark, *job_paths, "own").events.select("event_data"),
        [(DEPARTURE_EVENT,), (ARRIVAL_EVENT,)],
    )
    assert (
        list(tmp_path.glob("own/event=arrived/*.orc"))
        and not (tmp_path / "out/event_table").exists()
    )


@pytest.mark.parametrize("table_name", [None, "surviving_events"])
def test_failed_rerun_preserves_previous_outputs(
    spark, job_paths, airports, monkeypatch, table_name
):
    outputs = generate_events(spark, *job_paths, table_name)
    output_dir = Path(job_paths[-1])
    mtimes_before = get_file_mtimes(output_dir)
    original_parse = event_generation.parse_flight_text
    error_expr = raise_error(lit("disk full")).cast("string")
    monkeypatch.setattr(
        event_generation,
        "parse_flight_text",
        lambda lines: original_parse(lines).withColumn("dest", error_expr),
    )
    with pytest.raises(Exception, match="disk full"):
        write_events(
            create_flight_lines_df(spark, make_flight_line(fl_num="2"), ""),
            airports,
            str(output_dir),
            table_name,
        )
    assert get_file_mtimes(output_dir) == mtimes_before and outputs.events.count() == 2


def test_failed_staging_swap_is_rolled_back(spark, tmp_path, monkeypatch):
    def publish(text: str):
        with staging.staged(spark, str(tmp_path)) as staging_dir:
            os.mkdir(staging_dir)
            for name in "ab":
                Path(staging_dir, name).write_text(text)

    def fail_last_move(session, source, target, original_move=staging.move):
        if "/_run" in source and source.endswith("/b"):
            raise OSError("store unavailable")
        original_move(session, source, target)

    publish("old")
    monkeypatch.setattr(staging, "move", fail_last_move)
    with pytest.raises(OSError):
        publish("new")
    assert [(tmp_path / name).read_text() for name in "ab"] == ["old", "old"]


def test_airport_lookup_fails_fast_on_unknown_time_zone(airports):
    with pytest.raises(ValueError, match="unknown time zones: America/New_Yrok"):
        build_airport_lookup(airports.replace("America/New_York", "America/New_Yrok"))


@pytest.mark.parametrize("table_name", [None, "events_read_once"])
def test_raw_lines_are_read_once(spark, tmp_path, airports, table_name):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lines = create_flight_lines_df(
        spark, HEADER, make_flight_line(), make_flight_line(fl_date="9999999-01-01")
    )
    outputs = write_events(
        lines.mapInArrow(count_rows, lines.schema), airports, str(tmp_path), table_name
    )
    assert (
        outputs.rejected.count(),
        outputs.flights.count(),
        outputs.events.count(),
        rows_read.value,
    ) == (2, 1, 2, 3)


def test_empty_input_clears_existing_outputs(spark, job_paths, airports):
    generate_events(spark, *job_paths, "emptied_events")
    outputs = write_events(
        create_flight_lines_df(spark), airports, job_paths[-1], "emptied_events"
    )
    assert (
        outputs.rejected.isEmpty()
        and outputs.flights.isEmpty()
        and outputs.events.isEmpty()
    )


def test_rejected_text_lines_include_line_numbers_when_requested(spark, job_paths):
    rejected = generate_events(spark, *job_paths, numbered=True).rejected
    locations_df = rejected.selectExpr(
        "substring_index(file_path, '/', -1)", "line_no", "reason"
    )
    assert_same_rows(
        locations_df, [("201501.csv", 1, "header"), ("201502.csv", 1, "airport")]
    )


def test_each_line_is_corrected_or_rejected_for_first_failed_check(spark, airports):
    expected_reasons = {
        "FL_DATE,short": "header",
        "": "width",
        make_flight_line(fl_date="x") + ",": "width",
        make_flight_line(fl_date="2015-02-30", dep_time="7"): "date",
        make_flight_line(wheels_on="745", origin_airport_seq_id=""): "clock",
        make_flight_line(dest_airport_seq_id="0201", cancelled="1.00"): "airport",
    }
    validated_df = validate_lines(
        create_flight_lines_df(
            spark, make_flight_line(distance="n/a"), *expected_reasons
        ),
        airports,
    )
    assert (
        dict(collect_rows(rejected_lines(validated_df).select("line_text", "reason")))
        == expected_reasons
    )
    assert collect_rows(
        build_corrected_flights(validated_df).select("line_no", "distance")
    ) == [(1, "n/a")]


@pytest.mark.parametrize(
    "fault",
    [{"fl_date": "2015-13-01"}, {"arr_time": "12:30"}, {"origin_airport_seq_id": "9"}],
)
def test_strict_mode_raises_even_when_only_counting_rows(spark, airports, fault):
    with pytest.raises(Exception, match="unusable"):
        build_corrected_flights(
            validate_lines(
                create_flight_lines_df(spark, make_flight_line(**fault)),
                airports,
                strict=True,
            )
        ).count()


def test_strict_mode_skips_headers_and_truncated_lines(spark, airports):
    lines = create_flight_lines_df(spark, HEADER, "2015-01", make_flight_line())
    assert (
        build_corrected_flights(validate_lines(lines, airports, strict=True)).count()
        == 1
    )


def test_departures_and_arrivals_are_independent(spark, airports):
    lines = create_flight_lines_df(
        spark,
        make_flight_line(dep_time="", arr_time=""),
        make_flight_line(arr_time="", cancelled="1.00"),
        make_flight_line(dep_time="", arr_time="0010"),
        make_flight_line(dep_time="2330", arr_time="0210"),
    )
    events = expand_events(build_corrected_flights(validate_lines(lines, airports)))
    assert_same_rows(
        events.select("line_no", "event", "notify_time"),
        [
            (2, "departed", utc("2015-01-05 12:55")),
            (3, "arrived", utc("2015-01-05 08:10")),
            (4, "departed", utc("2015-01-06 04:30")),
            (4, "arrived", utc("2015-01-06 10:10")),
        ],
    )


def test_wall_clock_rule_accounts_for_dst_transition(spark, airports):
    validated_df = validate_lines(
        create_flight_lines_df(spark, make_flight_line(fl_date="2015-03-08")), airports
    )
    assert collect_rows(
        build_corrected_flights(validated_df).select("crs_dep_time")
    ) == [(utc("2015-03-08 13:00"),)]
    assert collect_rows(
        build_corrected_flights(validated_df, "wall").select("crs_dep_time")
    ) == [(utc("2015-03-08 12:00"),)]


def test_departure_delayed_past_midnight_shifts_to_next_day(spark, airports):
    line = make_flight_line(
        crs_dep_time="2350",
        dep_time="0020",
        dep_delay="30.00",
        crs_arr_time="0250",
        arr_time="0320",
    )
    repaired = repair_day_offsets(
        build_corrected_flights(
            validate_lines(create_flight_lines_df(spark, line), airports)
        )
    )
    assert collect_rows(
        repaired.select("dep_time", "crs_arr_time", "arr_time", "moved")
    ) == [
        (
            utc("2015-01-06 05:20"),
            utc("2015-01-06 10:50"),
            utc("2015-01-06 11:20"),
            True,
        )
    ]


def test_extreme_delay_shifts_departure_or_overflows_to_null(spark, airports):
    lines = create_flight_lines_df(
        spark,
        *(
            make_flight_line(dep_delay=delay)
            for delay in ("525600001.00", "9" * 30, "-" + "9" * 400)
        ),
    )
    repaired = repair_day_offsets(
        build_corrected_flights(validate_lines(lines, airports))
    ).select("dep_time", "arr_time", "moved")
    assert_same_rows(
        repaired,
        [
            (utc("3014-05-08 12:55"), utc("3014-05-08 18:56"), True),
            *[(None, None, True)] * 2,
        ],
    )


def test_quarantine_retry_partitions_lines_by_outcome(spark, airports, tmp_path):
    lines = create_flight_lines_df(
        spark,
        HEADER,
        make_flight_line(dep_time='"755"') + ", ",
        make_flight_line(dep_time="7:55"),
    )
    retry_quarantine(
        rejected_lines(validate_lines(lines, airports)), airports, str(tmp_path)
    )
    recovered, quarantined = (
        spark.read.parquet(f"{tmp_path}/outcome={outcome}")
        for outcome in ("recovered", "quarantined")
    )
    assert collect_rows(recovered.select("first_reason", "repaired_text")) == [
        ("width", make_flight_line())
    ]
    assert collect_rows(quarantined.select("line_no", "final_reason")) == [(3, "clock")]
