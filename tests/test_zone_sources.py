"""Tests for loading time zones from CSV lists and GeoJSON, and for applying airport corrections."""

import json
from itertools import groupby

import pytest

from flightloom.cli import main
from flightloom.operators import partitioning
from flightloom.operators.airports import build_airport_lookup
from flightloom.plans import airport_corrections
from flightloom.plans.airport_corrections import CorrectableEvents
from flightloom.plans.event_generation import generate_events, load_airport_lookup
from flightloom.plans.zone_boundaries import load_boundaries
from flightloom.sources.tables import AIRPORT_LINES, FLIGHT_LINES, ZONE_VERTICES
from tests.builders import (
    AIRPORT_ZONES,
    make_airport_line,
    make_airport_tables,
    get_file_mtimes,
    make_flight_line,
    create_df,
    create_flight_lines_df,
)
from tests.compare import assert_matches_sql, assert_same_rows

TRIANGLE = [[0, 0], [0.1 + 0.2, 0, 99], [0, 1e-7], [0, 0]]


def make_geojson_feature(
    zone: str, geometry_type: str, coordinates, name: str = "tzid"
) -> dict:
    geometry = {"coordinates": coordinates, "type": geometry_type}
    return {
        "type": "Feature",
        "properties": {name: zone, "area": 1},
        "geometry": geometry,
    }


def write_zone_list(path, rows) -> str:
    path.write_text(
        "tz,airport_id\n"
        + "".join(f"{zone},{airport_id}\n" for airport_id, zone in rows)
    )
    return str(path)


def test_zone_list_and_geojson_produce_same_events_as_vertex_table(
    spark, tmp_path, awkward_data
):
    rings = groupby(
        make_airport_tables()["zone_vertices"], key=lambda vertex: vertex[3]
    )
    features = [
        make_geojson_feature(zone, "Polygon", [[vertex[4:] for vertex in ring]])
        for zone, ring in rings
    ]
    (tmp_path / "zones.json").write_text(json.dumps({"features": features}))
    main(
        [
            "zones",
            "--geojson",
            f"{tmp_path}/zones.json",
            "--output",
            f"{tmp_path}/zones",
        ]
    )
    zone_list_path = write_zone_list(
        tmp_path / "zones.csv", enumerate(AIRPORT_ZONES.values(), 1)
    )
    source_args = [
        "--airports",
        AIRPORT_LINES.path(awkward_data),
        "--flights",
        FLIGHT_LINES.path(awkward_data),
    ]
    for zone_args in (
        ["--zones", ZONE_VERTICES.path(f"{tmp_path}/zones")],
        ["--zone-list", zone_list_path],
    ):
        main(["events", *source_args, *zone_args, "--output", f"{tmp_path}/out"])
        events_df = spark.read.text(f"{tmp_path}/out/all_events").toDF("line_text")
        assert_matches_sql(events_df, "sink_events_text", awkward_data)


def test_airport_in_zone_list_does_not_require_coordinates(spark, tmp_path):
    airport_versions = [
        ("11", "n/a", "999", "1"),
        ("12", "", "", "1"),
        ("21", "5", "25", "2"),
    ]
    (tmp_path / "airports.csv").write_text(
        "\n".join(
            make_airport_line(*fields, airport_id=airport_id)
            for *fields, airport_id in airport_versions
        )
    )
    zone_list_path = write_zone_list(tmp_path / "zones.csv", [(1, "Asia/Tokyo")] * 2)
    assert_same_rows(
        load_airport_lookup(
            spark, f"{tmp_path}/airports.csv", zone_list_path, zone_list=True
        ),
        [("11", None, "999", "Asia/Tokyo"), ("12", None, None, "Asia/Tokyo")],
    )


@pytest.mark.parametrize(
    "row, message",
    [((99, "America/New_Yrok"), "New_Yrok"), ((1, "UTC"), "with 2 time zones")],
)
def test_invalid_zone_list_fails_before_writing_output(
    spark, tmp_path, awkward_data, row, message
):
    zone_list_path = write_zone_list(tmp_path / "zones.csv", [(1, "Asia/Tokyo"), row])
    source_paths = (
        AIRPORT_LINES.path(awkward_data),
        zone_list_path,
        FLIGHT_LINES.path(awkward_data),
    )
    with pytest.raises(ValueError, match=message):
        generate_events(spark, *source_paths, f"{tmp_path}/out", zone_list=True)
    assert not (tmp_path / "out").exists()


def test_geojson_load_preserves_exact_coordinates_and_reports_errors(spark, tmp_path):
    feature_specs = [
        (
            "Asia/Tokyo",
            "MultiPolygon",
            [[TRIANGLE, TRIANGLE[::-1]], [TRIANGLE[:-1]], [TRIANGLE]],
        ),
        ("UTC", "Point", [1, 2]),
        ("Mars/Olympus", "Polygon", [TRIANGLE]),
        ("UTC", "Polygon", [[[1], [1]]]),
    ]
    features = [make_geojson_feature(*spec, name="zone") for spec in feature_specs]
    (tmp_path / "indented.json").write_text(
        json.dumps({"features": features}, indent=2)
    )
    (tmp_path / "cut off.json").write_text('{"features": [{"type"')
    vertices_df, problems_df = load_boundaries(
        spark, f"{tmp_path}/*.json", f"{tmp_path}/out", "zone"
    )
    expected_rings = {(0, 0): TRIANGLE, (0, 1): TRIANGLE[::-1], (2, 0): TRIANGLE}
    assert sorted(
        map(
            tuple,
            vertices_df.select(
                "polygon_no", "ring_no", "vertex_no", "lon", "lat"
            ).collect(),
        )
    ) == [
        (*ring_key, vertex_no, *position[:2])
        for ring_key in expected_rings
        for vertex_no, position in enumerate(expected_rings[ring_key])
    ]
    assert vertices_df.select("polygon_id").distinct().count() == 2
    assert_same_rows(
        problems_df.select("feature_no", "problem"),
        [
            *enumerate(
                ["unclosed_ring", "other_geometry", "unknown_zone", "bad_coordinates"]
            ),
            (None, "unreadable_file"),
        ],
    )


def test_interrupted_correction_resumes_and_matches_full_rebuild(
    spark, tmp_path, monkeypatch
):
    def build_lookup(zones: dict[str, str]):
        schema = "airport_seq_id string, latitude string, longitude string, tz string"
        return build_airport_lookup(
            create_df(
                spark,
                schema,
                [(seq_id, "1", "2", zone) for seq_id, zone in zones.items()],
            )
        )

    original_lookup = build_lookup(
        {"101": "UTC", "same": "UTC", "moved": "UTC", "gone": "UTC"}
    )
    corrected_lookup = build_lookup(
        {"101": "UTC", "same": "UTC", "moved": "Asia/Tokyo", "new": "UTC"}
    )
    affected_lines = (
        make_flight_line(dest_airport_seq_id=dest, arr_time="")
        for dest in ("moved", "gone", "new")
    )
    lines_df = create_flight_lines_df(
        spark,
        *affected_lines,
        make_flight_line(dest_airport_seq_id="same", fl_date="2015-02-01"),
        "cut off",
    )
    table, rebuilt_table = (
        CorrectableEvents(spark, f"{tmp_path}/{name}") for name in ("table", "rebuilt")
    )
    table.build(lines_df, original_lookup)
    rebuilt_table.build(lines_df, corrected_lookup)
    february_mtimes = get_file_mtimes(tmp_path / "table/events/ym=201502")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(airport_corrections, "_differences", lambda *_: 1 / 0)
        table.correct(lines_df, corrected_lookup)
    for _ in range(2):
        table.correct(lines_df, corrected_lookup)
    changes_df = table.changes.read().select("line_no", "change_kind")
    assert_same_rows(changes_df, [(1, "changed"), (2, "withdrawn"), (3, "added")])
    assert_same_rows(table.events.read(), rebuilt_table.events.read())
    assert_same_rows(table.rejected.read(), rebuilt_table.rejected.read())
    assert get_file_mtimes(tmp_path / "table/events/ym=201502") == february_mtimes


def test_correction_above_broadcast_limit_shuffles_few_unaffected_events(
    spark, tmp_path, monkeypatch
):
    def build_lookup(zone: str):
        schema = "airport_seq_id string, latitude string, longitude string, tz string"
        zones = {"101": "UTC", "201": "UTC", "301": zone}
        return build_airport_lookup(
            create_df(
                spark, schema, [(seq_id, "1", "2", tz) for seq_id, tz in zones.items()]
            )
        )

    original_lookup = build_lookup("UTC")
    corrected_lookup = build_lookup("Asia/Tokyo")
    lines_df = create_flight_lines_df(
        spark,
        *[make_flight_line()] * 980,
        *[make_flight_line(dest_airport_seq_id="301")] * 20,
    )
    join_input_counts = []
    original_join = type(lines_df).join
    original_hint = type(lines_df).hint

    def counting_join(df, other, on=None, how=None):
        if "event_data" in df.columns and "line_no" in other.columns:
            join_input_counts.append(df.count())
        return original_join(df, other, on, how)

    def counting_hint(df, *args):
        if "event_data" in df.columns:
            join_input_counts.append(df.count())
        return original_hint(df, *args)

    monkeypatch.setattr(
        partitioning, "BYTES_PER_VALUE", partitioning.BROADCAST_LIMIT_BYTES // 10
    )
    monkeypatch.setattr(type(lines_df), "join", counting_join)
    monkeypatch.setattr(type(lines_df), "hint", counting_hint)
    table = CorrectableEvents(spark, str(tmp_path))
    table.build(lines_df, original_lookup)
    table.correct(lines_df, corrected_lookup)
    assert 40 <= max(join_input_counts) < 200
    assert_same_rows(
        table.changes.read().groupBy("change_kind").count(), [("changed", 40)]
    )
    assert_same_rows(
        table.events.read().groupBy("arr_airport_tzoffset").count(),
        [(0.0, 1960), (32400.0, 40)],
    )


def build_zone_lookup(spark, **zones: str):
    rows = [
        (seq_id, "1", None, zone)
        for seq_id, zone in {"101": "UTC", "201": "UTC", **zones}.items()
    ]
    return build_airport_lookup(
        create_df(
            spark,
            "airport_seq_id string, latitude string, longitude string, tz string",
            rows,
        )
    )


def test_correction_scans_unaffected_events_at_most_twice(
    spark, tmp_path, events_opened
):
    lines_df = create_flight_lines_df(
        spark,
        *[make_flight_line()] * 500,
        make_flight_line(dest_airport_seq_id="moved"),
    )
    table = CorrectableEvents(spark, str(tmp_path))
    table.build(lines_df, build_zone_lookup(spark, moved="UTC"))
    table.correct(lines_df, build_zone_lookup(spark, moved="Asia/Tokyo"))
    assert sum(events_opened) < 2100
    assert_same_rows(
        table.changes.read().select("line_no", "change_kind"), [(501, "changed")] * 2
    )


def test_successive_corrections_handle_null_duplicate_and_empty_lines(
    spark, tmp_path, monkeypatch
):
    moved_dest_line, new_dest_line = (
        make_flight_line(dest_airport_seq_id=dest, arr_time="")
        for dest in ("moved", "new")
    )
    rows = [
        ("a", 1, moved_dest_line),
        ("a", 1, moved_dest_line),
        ("a", None, moved_dest_line),
        ("a", 2, None),
        ("a", 3, ""),
        ("a", 4, new_dest_line),
    ]
    lines_df = create_df(spark, FLIGHT_LINES, rows)
    table = CorrectableEvents(spark, str(tmp_path))
    table.build(lines_df, build_zone_lookup(spark, moved="UTC"))
    initial_mtimes = get_file_mtimes(tmp_path / "events/ym=201501")
    table.correct(lines_df, build_zone_lookup(spark, moved="UTC", unused="UTC"))
    lookup_with_new_airport = build_zone_lookup(spark, moved="UTC", new="UTC")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(airport_corrections, "_differences", lambda *_: 1 / 0)
        table.correct(lines_df, lookup_with_new_airport)
    assert (
        initial_mtimes.items() < get_file_mtimes(tmp_path / "events/ym=201501").items()
    )
    table.correct(lines_df, lookup_with_new_airport)
    assert_same_rows(table.events.read().select("line_no"), [(1,), (1,), (None,), (4,)])
    table.correct(lines_df, build_zone_lookup(spark, moved="Asia/Tokyo", new="UTC"))
    changes_df = table.changes.read().select("revision", "line_no", "change_kind")
    assert_same_rows(changes_df, [(2, 4, "added"), *[(3, 1, "changed")] * 4])
