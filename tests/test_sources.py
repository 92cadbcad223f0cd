"""Tests for reading archives, text files and file listings."""

import gzip
import os
import random
import zipfile

import pytest

from flightloom.operators.archives import extract_archive_lines, unpack
from flightloom.sources.files import list_files, read_archives, read_flight_lines
from flightloom.sources.tables import FLIGHT_ARCHIVES
from flightloom.sources.zips import split_lines, unzip_blocks
from tests.builders import create_df, utc, write_inbox, zip_bytes
from tests.compare import assert_same_rows, collect_rows

ARCHIVES_SCHEMA = "name string, zip_bytes binary"


@pytest.mark.parametrize("block_chars", [1, 3, 1000])
def test_lines_split_on_lf_crlf_or_cr_for_any_block_size(spark, block_chars):
    expected = {
        "a\nb\r\nc\rd": ["a", "b", "c", "d"],
        "a\r\n\r\n\n": ["a", "", ""],
        "\n": [""],
        "\N{BYTE ORDER MARK}é \f\N{LINE SEPARATOR}x\n": [
            "\N{BYTE ORDER MARK}é \f\N{LINE SEPARATOR}x"
        ],
    }
    archives = create_df(
        spark,
        ARCHIVES_SCHEMA,
        [(text, zip_bytes(("z.csv", text), ("a.csv", "other"))) for text in expected],
    )
    lines = split_lines(unzip_blocks(archives, block_chars=block_chars)).select(
        "name", "line_no", "line_text"
    )
    assert_same_rows(
        lines,
        [
            (text, n, line)
            for text in expected
            for n, line in enumerate(expected[text], 1)
        ],
    )


def test_unreadable_archive_reports_error_and_yields_no_lines(spark):
    # These archives are intentionally corrupted.
    valid_zip = zip_bytes(
        ("a.csv", "first\nlast"), ("notes", "remark"), compression=zipfile.ZIP_STORED
    )
    unreadable_zips = {
        "no bytes": b"",
        "web page": b"<html>Try later</html>",
        "cut off": valid_zip[:40],
        "no members": zip_bytes(),
        "utf-16": zip_bytes(("a.csv", "text".encode("utf-16"))),
        "bad last byte": zip_bytes(("a.csv", b"line\n" * 5000 + b"\xff")),
        "wrong checksum": valid_zip.replace(b"last", b"lost"),
        "other member damaged": valid_zip.replace(b"remark", b"remake"),
    }
    archives = create_df(
        spark,
        ARCHIVES_SCHEMA,
        [*unreadable_zips.items(), ("empty member", zip_bytes(("a.csv", "")))],
    )
    expected = [*((name, True) for name in unreadable_zips), ("empty member", False)]
    lines = split_lines(unzip_blocks(archives, block_chars=16))
    assert_same_rows(lines.selectExpr("name", "problem IS NOT NULL"), expected)
    assert lines.filter("line_no IS NOT NULL").isEmpty()
    assert_same_rows(
        unzip_blocks(archives).selectExpr("name", "problem IS NOT NULL"), expected
    )


@pytest.mark.parametrize(
    "field_at, value", [(10, 9), (8, 1)], ids=["deflate64", "encrypted"]
)
def test_unsupported_secondary_member_is_not_treated_as_corruption(
    spark, field_at, value
):
    # Patch the central directory entry of the "notes" member so that it cannot be decoded.
    content = bytearray(zip_bytes(("a.csv", "flights"), ("notes", "remark")))
    content[content.rindex(b"PK\x01\x02") + field_at] = value
    blocks = unzip_blocks(create_df(spark, ARCHIVES_SCHEMA, [("a", bytes(content))]))
    assert collect_rows(blocks.select("problem", "text")) == [(None, "flights")]


def test_large_archive_is_fully_read_and_split_across_partitions(spark):
    rng = random.Random(0)
    text = "\n".join(f"{n},{rng.randbytes(50).hex()}" for n in range(1, 100_001))
    archives = create_df(
        spark,
        FLIGHT_ARCHIVES,
        [("201501.zip", utc("2015-02-01"), zip_bytes(("a.csv", text)))],
    )
    lines = extract_archive_lines(unpack(archives)).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    totals = lines.selectExpr(
        "count(*)",
        "count_if(startswith(line_text, line_no || ','))",
        "count(DISTINCT task) > 1",
    )
    assert collect_rows(totals) == [(100_000, 100_000, True)]


def test_read_archives_includes_zero_byte_files_and_opens_only_matching_paths(
    spark, tmp_path
):
    inbox = write_inbox(
        tmp_path,
        {
            "a/201501.Zip": b"",
            "b/201501.ZIP": b"x",
            "201502.zip": b"y",
            "201501.txt": b"z",
        },
    )
    january_archives = read_archives(spark, inbox).filter(
        "archive_path LIKE '%201501%'"
    )
    (tmp_path / "201502.zip").unlink()
    assert_same_rows(january_archives.select("zip_bytes"), [(b"",), (b"x",)])


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    text = "".join(f"{n}\n" for n in range(1, 3001))
    (tmp_path / "split.csv").write_text(text)
    (tmp_path / "whole.csv.gz").write_bytes(gzip.compress(text.encode()))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    lines = read_flight_lines(session, str(tmp_path), numbered=True)
    assert_same_rows(
        lines.select("line_no", "line_text"), [(n, str(n)) for n in range(1, 3001)] * 2
    )


def test_list_files_includes_zero_byte_files_and_subdirectories(spark, tmp_path):
    (tmp_path / "sub folder").mkdir()
    (tmp_path / "sub folder" / "é 100%.csv").write_text("abc")
    (tmp_path / "empty.csv").touch()
    listing = list_files(spark, str(tmp_path)).selectExpr(
        "substring_index(file_path, '/', -1)", "size_bytes"
    )
    assert_same_rows(listing, [("é 100%.csv", 3), ("empty.csv", 0)])


def test_list_files_supports_globs_and_large_files_and_skips_hidden_files(
    spark, tmp_path
):
    write_inbox(
        tmp_path,
        dict.fromkeys(
            ["top.csv", "a/huge.csv", "a/b.txt", "a/_SUCCESS", ".trash/c.csv"], b""
        ),
    )
    # Use a sparse file to avoid allocating disk space.
    os.truncate(tmp_path / "a/huge.csv", 3_000_000_000)
    for pattern, sizes in {
        "": [0, 0, 3_000_000_000],
        "/*/*.csv": [3_000_000_000],
        "/top.csv": [0],
    }.items():
        assert (
            sorted(
                row.size_bytes
                for row in list_files(spark, f"{tmp_path}{pattern}").dropna().collect()
            )
            == sizes
        )
