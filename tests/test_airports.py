"""Tests for airport file parsing and time zone resolution."""

import csv
import datetime
import random

from flightloom.operators.airports import (
    parse_airport_versions,
    resolve_zones_from_boundaries,
    parse_airport_lines,
)
from flightloom.sources.tables import AIRPORT_LINES, ZONE_VERTICES
from tests.builders import (
    make_airport_line,
    create_df,
    make_ring_rows,
    make_square_corners,
)
from tests.compare import assert_same_rows, collect_rows


def create_airport_lines_df(spark, *lines):
    return create_df(spark, AIRPORT_LINES, list(enumerate(lines, 1)))


def test_quoted_fields_preserve_commas_quotes_and_spaces(spark):
    name = '" Ünder ""the"" Hill, a\\b "'
    line = make_airport_line(
        "7", "1.5", "-2.5", airport_name=name, start_date="2015-02-03", is_latest="1"
    )
    versions = parse_airport_versions(create_airport_lines_df(spark, line))
    assert collect_rows(
        versions.select(
            "airport_name",
            "airport",
            "latitude",
            "start_date",
            "is_closed",
            "is_latest",
        )
    ) == [
        (' Ünder "the" Hill, a\\b ', None, 1.5, datetime.date(2015, 2, 3), None, True)
    ]


def test_parsing_matches_csv_module_on_random_fields(spark):
    rng = random.Random(2)

    def make_random_field():
        value = "".join(
            rng.choices(["null", *'a ,"\\#é\t\0', chr(0xFFFF)], k=rng.randrange(4))
        )
        return (
            '"{}"'.format(value.replace('"', '""'))
            if rng.random() < 0.5 or {",", '"'} & set(value)
            else value
        )

    full_lines = [
        f"{n}," + "".join(f"{make_random_field()}," for _ in range(31))
        for n in range(500)
    ]
    lines = [
        *full_lines,
        *(line[: -rng.randrange(1, 40)] for line in full_lines),
        '1,"' + 'x"",' * 50_000 + '"' + "," * 30,
    ]
    expected = [
        (line_no, *(value or None for value in (fields + [""] * 5)[:32]))
        for line_no, line in enumerate(lines[:-1], 1)
        if len(fields := next(csv.reader([line]))) >= 27
    ]
    long_field_row = (len(lines), "1", 'x",' * 50_000, *[None] * 30)
    assert_same_rows(
        parse_airport_lines(create_airport_lines_df(spark, *lines)),
        [*expected, long_field_row],
    )


def test_drops_lines_truncated_before_longitude_and_keeps_last_duplicate(spark):
    lines = create_airport_lines_df(
        spark,
        make_airport_line("AIRPORT_SEQ_ID", "LATITUDE", "LONGITUDE"),
        "",
        make_airport_line("1", "10", "10"),
        make_airport_line("1", "20", "20"),
        "1" + "," * 25,
        '1,"' + "," * 40,
        "2" + "," * 26,
        make_airport_line("3", "90.1", "180") + "," * 30_000,
    )
    versions = parse_airport_versions(lines).select(
        "airport_seq_id", "latitude", "longitude"
    )
    assert_same_rows(versions, [(1, 20.0, 20.0), (2, None, None), (3, None, 180.0)])


def test_zone_lookup_handles_polygon_holes_boundaries_and_overlaps(spark):
    vertices = [
        *make_ring_rows(1, 0, "Europe/Berlin", make_square_corners(0, 0, 10)),
        *make_ring_rows(1, 1, "Europe/Berlin", make_square_corners(2, 2, 4)),
        *make_ring_rows(2, 0, "Europe/Madrid", make_square_corners(3, 3, 1)),
        *make_ring_rows(3, 0, "Europe/Athens", make_square_corners(8, 8, 10)),
        *make_ring_rows(
            4, 0, "America/Lima", [(-30, -10), (-20, -20), (-10, -10), (-20, 0)]
        ),
    ]
    expected = {
        ("1", "1"): "Europe/Berlin",
        ("5", "5"): "UTC",
        ("3.5", "3.5"): "Europe/Madrid",
        ("9", "9"): "Europe/Athens",
        ("0", "1"): "Europe/Berlin",
        ("1", "0"): "Europe/Berlin",
        ("10", "1"): "UTC",
        ("1", "10"): "UTC",
        ("-20", "-10"): "America/Lima",
        ("-40", "-10"): "UTC",
        ("-40", "-20"): "UTC",
        ("181", "1"): None,
        ("1", "NaN"): None,
    }
    lines = create_airport_lines_df(
        spark,
        *(make_airport_line(str(n), lat, lon) for n, (lon, lat) in enumerate(expected)),
    )
    zones = resolve_zones_from_boundaries(
        lines, create_df(spark, ZONE_VERTICES, vertices)
    )
    assert {(lon, lat): zone for _, lat, lon, zone in collect_rows(zones)} == expected
