"""Tests for token files: lossless round trips and zero-copy random access."""

import zlib

import pyarrow as pa
import pytest

from flightloom.llm.queries import TOKENIZER_FILENAME, token_file_checksums
from flightloom.llm.tables import DOCUMENTS, resolve_tokenizer_path
from flightloom.llm.token_files import SequenceFile, read_token_files, write_token_files
from tests.builders import read_stored_rows
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, library_ids, pack_token_ids


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write the edge-case rows to multiple files in batches of four 50-token sequences and return the directory."""
    output_dir = tmp_path_factory.mktemp("tokens") / "two words"
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(
        documents(session, EDGE_CASE_ROWS),
        str(output_dir),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        50,
        4,
    )
    assert len(list(output_dir.glob("sequences/*"))) > 1
    return output_dir


def test_edge_case_rows_round_trip_in_order(spark, folder):
    stored_rows = sorted(
        collect_rows(read_token_files(spark, str(folder))), key=lambda row: row[1]
    )
    assert_same_rows(
        [row[::2] for row in stored_rows],
        [
            (doc_id, pack_token_ids([*library_ids(text), 0]))
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    assert [row[0] for row in stored_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None),
    ]
    assert [start for _, start, _ in stored_rows] == [
        0,
        *(start + len(ids) // 4 for _, start, ids in stored_rows[:-1]),
    ]


def test_standard_arrow_reader_recovers_token_ids_using_attention_mask(spark, folder):
    ids = []
    for path in sorted(folder.glob("sequences/*")):
        table = pa.ipc.open_stream(path).read_all().combine_chunks()
        assert table.schema.types == [
            pa.list_(pa.uint16(), 50),
            pa.list_(pa.bool_(), 50),
        ]
        tokens, mask = (column.chunk(0).flatten() for column in table.columns)
        assert mask.false_count < 50
        ids += tokens.filter(mask).to_pylist()
    assert pack_token_ids(ids) == b"".join(
        row.ids
        for row in read_token_files(spark, str(folder)).orderBy("start").collect()
    )


def test_sequence_file_supports_zero_copy_random_access(folder):
    for path in folder.glob("sequences/*"):
        expected = pa.ipc.open_stream(path).read_all().to_pylist()
        with SequenceFile(str(path)) as file:
            assert len(file) == len(expected)
            for index in reversed(range(len(file))):
                allocated_before = pa.total_allocated_bytes()
                ids, mask = file[index]
                assert (
                    pa.total_allocated_bytes() <= allocated_before
                    and not ids.flags.owndata
                )
                assert {
                    "input_ids": ids.tolist(),
                    "attention_mask": mask.to_pylist(),
                } == expected[index]
            with pytest.raises(IndexError):
                file[len(file)]


def test_large_token_ids_are_stored_as_32_bit(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, "one")]),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        2,
        end_id=70_000,
    )
    assert collect_rows(read_token_files(spark, str(tmp_path))) == [
        (1, 0, pack_token_ids([*library_ids("one"), 70_000]))
    ]


def test_empty_input_writes_empty_index_and_overwrite_is_rejected(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(TOKENIZER_FILENAME)
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []),
            str(tmp_path),
            resolve_tokenizer_path(TOKENIZER_FILENAME),
        )


def test_sample_checksums_match_reference_tokenizer(spark, small_data):
    expected, start = [], 0
    for row in sorted(
        read_stored_rows(DOCUMENTS, small_data), key=lambda row: row["doc_id"]
    ):
        ids = [*library_ids(row["text"]), 0]
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(pack_token_ids(ids)))
        )
        start += len(ids)
    assert_same_rows(token_file_checksums(spark, small_data), expected)
