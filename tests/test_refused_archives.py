"""Tests for diagnosing and recovering rejected archives, and for quick ingest. Archives are intentionally malformed."""

import io
import zipfile
from collections import Counter

from flightloom.audits.queries import explain_refused_headers, quick_ingest_audit
from flightloom.layout import HEADER, HEADER_NAMES
from flightloom.plans.archive_recovery import recover_archives
from flightloom.plans.ingest import backfill
from flightloom.plans.queries import recover_refused_archives
from flightloom.sources.tables import FLIGHT_ARCHIVES
from tests import plain_ingest
from tests.builders import (
    make_flight_archive,
    make_flight_line,
    number_lines,
    read_stored_rows,
    utc,
    write_inbox,
    write_tables,
    zip_bytes,
)
from tests.compare import assert_same_rows

FLIGHT_LINE = make_flight_line()
BOM = "\N{BYTE ORDER MARK}"
RENAMED_HEADER = HEADER.replace("FL_NUM", "FLIGHT_NO")


def reverse_fields(line: str) -> str:
    return ",".join(reversed(line.split(",")))


def make_archive_rows(archives: dict[str, bytes]) -> list[tuple]:
    return [(path, utc("2016-01-01"), content) for path, content in archives.items()]


def test_ingest_reports_unexpected_header(spark, tmp_path):
    archives = {
        "201501-a.zip": make_flight_archive(
            *[FLIGHT_LINE] * 12_000, header=RENAMED_HEADER
        ),
        "201501-b.zip": zip_bytes(("a.csv", "")),
        "201501-c.ZIP": make_flight_archive(FLIGHT_LINE),
        "undated.zip": make_flight_archive(FLIGHT_LINE),
    }
    statuses = backfill(
        spark, write_inbox(tmp_path / "inbox", archives), f"{tmp_path}/landing"
    )
    assert_same_rows(
        statuses.select("status", "problem"),
        [
            ("unexpected_format", f"found the header {RENAMED_HEADER}"),
            ("unexpected_format", "found no line"),
        ]
        + [("landed", None), ("no_month", None)],
    )


def test_each_rejected_header_is_diagnosed(spark, tmp_path):
    expected_by_header = {
        " ": ("empty", "", HEADER, ""),
        BOM + HEADER: ("byte_order_mark", BOM + HEADER, "", ""),
        f'"fl_date"{HEADER[7:]},': (
            "spelling",
            f'"fl_date"{HEADER[7:]},',
            "FL_DATE",
            '"fl_date",',
        ),
        reverse_fields(HEADER): ("reordered", reverse_fields(HEADER), "", ""),
        " x,y,x ": ("no_header", "x,y,x", HEADER, "x,y,x"),
    }
    first_lines = {
        f"flights/raw/{n}.csv": line
        for n, line in enumerate([*expected_by_header, HEADER])
    }
    inbox = {
        "201501.zip": make_flight_archive(FLIGHT_LINE, header=RENAMED_HEADER),
        "undated.zip": make_flight_archive(header="x"),
    }
    data_dir = write_tables(
        tmp_path,
        flight_archives=make_archive_rows(inbox),
        landed_files=[
            (path, 1, utc("2016-01-01"))
            for path in [*first_lines, "flights/raw/zero.csv"]
        ],
        flight_lines=[
            row
            for path, line in first_lines.items()
            for row in number_lines([line, HEADER], path)
        ],
    )
    assert_same_rows(
        explain_refused_headers(spark, data_dir).drop("path"),
        [
            ("inbox", "columns_differ", RENAMED_HEADER, "FL_NUM", "FLIGHT_NO"),
            ("landed", "empty", None, HEADER, ""),
            *(("landed", *diagnosis) for diagnosis in expected_by_header.values()),
        ],
    )


def test_recovery_is_idempotent_and_reports_unrecoverable_archives(spark, tmp_path):
    text = f"{HEADER}\r\n{FLIGHT_LINE}\r\n"
    reordered = [reverse_fields(f"X,{line}") for line in (RENAMED_HEADER, FLIGHT_LINE)]
    archives = {
        "1/201501-a.zip": zip_bytes(("x_ONTIME.csv", (BOM + text).encode("utf-16-be"))),
        "2/201501-a.zip": zip_bytes(("x_ONTIME.csv", BOM + text)),
        "1/201501-b.zip": zip_bytes(("notes.txt", "read me"), ("x_ONTIME.csv", text)),
        "2/201501-b.zip": make_flight_archive(FLIGHT_LINE),
        "201502-c.zip": make_flight_archive("short", *reordered, header=reordered[0]),
        "201502-d.zip": make_flight_archive(
            f"{FLIGHT_LINE},1", header=f"{HEADER},FLIGHT_NO"
        ),
        "201502-e.zip": make_flight_archive(FLIGHT_LINE)[:50],
    }
    inbox = FLIGHT_ARCHIVES.path(
        write_tables(tmp_path, flight_archives=make_archive_rows(archives))
    )
    for _ in range(2):
        staged = recover_archives(spark, inbox, f"{tmp_path}/staging")
    assert_same_rows(
        staged.current,
        [
            ("2/201501-a.zip", 2, "201501", FLIGHT_LINE),
            ("201502-c.zip", 4, "201502", FLIGHT_LINE),
        ],
    )
    assert_same_rows(
        staged.superseded,
        [(f"1/201501-{suffix}.zip", 2, "201501", FLIGHT_LINE) for suffix in "ab"],
    )
    assert_same_rows(
        staged.report.filter("ym = '201502'").select(
            "outcome", "problem", "rows_recovered", "rows_dropped"
        ),
        [
            ("recovered", None, 1, 2),
            ("refused", "not named exactly once: FL_NUM", 0, 0),
            ("refused", "BadZipFile: File is not a zip file", 0, 0),
        ],
    )


def reference_recovery(content: bytes) -> list[tuple] | None:
    """Return an archive's numbered flight lines in the standard layout, or None if it is unrecoverable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        raw = archive.read(
            [name for name in archive.namelist() if name.endswith("ONTIME.csv")][0]
        )
        text = raw.decode(
            "utf-16" if raw[:2] in (b"\xff\xfe", b"\xfe\xff") else "utf-8-sig"
        )
        header, *lines = (
            plain_ingest.clean_line(line.decode())
            for line in text.encode().splitlines()
        )
    except (zipfile.BadZipFile, IndexError, ValueError):
        return None
    columns = [
        {"FLIGHT_NO": "FL_NUM"}.get(name, name) for name in header.strip().split(",")
    ]
    if any(columns.count(name) != 1 for name in HEADER_NAMES):
        return None
    rows = [
        (n, line.split(","))
        for n, line in enumerate(lines, 2)
        if line.count(",") + 1 == len(columns)
    ]
    rows = [
        (n, [fields[columns.index(name)] for name in HEADER_NAMES])
        for n, fields in rows
    ]
    return [(n, ",".join(fields)) for n, fields in rows if fields[0] != "FL_DATE"]


def test_recovered_lines_match_python_reference(spark, sample_data):
    archives = read_stored_rows(FLIGHT_ARCHIVES, sample_data)
    content_by_path = {
        archive["archive_path"]: archive["zip_bytes"] for archive in archives
    }
    expected, newer_stems = [], set()
    for path, ym, status, *_ in plain_ingest.reference_backfill(archives)[0]:
        rows = (
            reference_recovery(content_by_path[path])
            if status in ("unreadable", "unexpected_format")
            else None
        )
        expected += [
            (path, n, ym, line, plain_ingest.stem(path) in newer_stems)
            for n, line in rows or []
        ]
        if status == "landed" or rows is not None:
            newer_stems.add(plain_ingest.stem(path))
    assert expected
    assert_same_rows(recover_refused_archives(spark, sample_data), expected)


def test_quick_ingest_audit_matches_python_reference(spark, any_data):
    archives = read_stored_rows(FLIGHT_ARCHIVES, any_data)
    statuses, validated_rows = plain_ingest.reference_backfill(archives)
    validated_paths = {
        plain_ingest.stem(path): path
        for path, _, status, *_ in statuses
        if status == "landed"
    }
    quick_paths, quick_rows = {}, {}
    for archive in plain_ingest.sort_by_modified_time(archives):
        path, member = archive["archive_path"], plain_ingest.read_zip_member(
            archive["zip_bytes"], "ONTIME.csv"
        )
        if member and plain_ingest.month(path):
            quick_paths[plain_ingest.stem(path)] = path
            quick_rows[plain_ingest.stem(path)] = plain_ingest.flight_rows(
                map(plain_ingest.clean_lightly, member[1])
            )
    expected = []
    for stem in quick_paths | validated_paths:
        quick, validated = Counter(quick_rows.get(stem)), Counter(
            validated_rows.get(stem)
        )
        counts = (
            counter.total()
            for counter in (quick, validated, quick - validated, validated - quick)
        )
        expected.append(
            (
                stem,
                plain_ingest.month(stem),
                quick_paths.get(stem),
                validated_paths.get(stem),
                *counts,
            )
        )
    assert_same_rows(quick_ingest_audit(spark, any_data), expected)
