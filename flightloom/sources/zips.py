"""Read ZIP archives as text.

Spark has no ZIP codec, so each archive is decompressed in Python, in the task that holds it. Text
is returned in blocks of bounded size, which are cheap to shuffle. All per-line processing runs
in the JVM.
"""

import codecs
import io
import lzma
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from fnmatch import fnmatchcase
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode_outer, split

BLOCK_CHARS = 1 << 20
BLOCK_SCHEMA = "member_name string, problem string, first_line_no bigint, text string"
BLOCK_TYPES = {
    "member_name": pa.string(),
    "problem": pa.string(),
    "first_line_no": pa.int64(),
    "text": pa.string(),
}

# Members with more blocks than this are decompressed twice to avoid buffering them in memory.
MAX_BUFFERED_BLOCKS = 64

# Exceptions the standard library raises for corrupt, encrypted or undecodable archives.
ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def unzip_blocks(
    archives: DataFrame,
    member_pattern: str = "*",
    block_chars: int = BLOCK_CHARS,
    marked: bool = False,
) -> DataFrame:
    """Decompress ``zip_bytes`` into ``member_name, problem, first_line_no, text``, one row per block of whole lines.

    Text is read from the first member whose name matches ``member_pattern``. An archive with no text
    produces one row with a null ``text``: ``problem`` holds the read error, or is null if the member
    is simply empty. Corruption in any member makes the archive unreadable, but encryption or
    unsupported compression in other members is ignored.

    Text is decoded as UTF-8. With ``marked``, a leading byte-order mark is stripped and used to detect UTF-16.
    """
    read_archive = partial(
        _read_archive,
        member_pattern=member_pattern,
        block_chars=block_chars,
        marked=marked,
    )

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _decompress_batch(batch, read_archive, block_chars)

    return archives.mapInArrow(
        decompress_batches,
        f"{archives.drop('zip_bytes').schema.toDDL()}, {BLOCK_SCHEMA}",
    )


def split_lines(blocks: DataFrame) -> DataFrame:
    """Explode text blocks into ``line_no`` and ``line_text``. Both are null where ``text`` is null."""
    lines = blocks.select(
        "*", posexplode_outer(split("text", "\n", -1)).alias("line_no", "line_text")
    )
    return lines.withColumn("line_no", col("first_line_no") + col("line_no")).drop(
        "first_line_no", "text"
    )


def _decompress_batch(
    batch: pa.RecordBatch, read_archive: Callable, block_chars: int
) -> Iterator[pa.RecordBatch]:
    """Decompress a batch of archives. Small archives share an output batch, and large ones span several."""
    passthrough = batch.drop_columns(["zip_bytes"])
    row_indices, blocks, buffered_chars = [], [], 0
    for row_index, content in enumerate(batch.column("zip_bytes")):
        for block in read_archive(content.as_py()):
            row_indices.append(row_index)
            blocks.append(block)
            buffered_chars += len(block.get("text", ""))
            if buffered_chars >= block_chars:
                yield _with_blocks(passthrough.take(row_indices), blocks)
                row_indices, blocks, buffered_chars = [], [], 0
    if blocks:
        yield _with_blocks(passthrough.take(row_indices), blocks)


def _with_blocks(batch: pa.RecordBatch, blocks: list[dict]) -> pa.RecordBatch:
    for name, arrow_type in BLOCK_TYPES.items():
        batch = batch.append_column(
            name, pa.array([block.get(name) for block in blocks], arrow_type)
        )
    return batch


def _read_archive(
    content: bytes, member_pattern: str, block_chars: int, marked: bool = False
) -> Iterator[dict]:
    try:
        name, blocks = _read_verified_text(
            zipfile.ZipFile(io.BytesIO(content)), member_pattern, block_chars, marked
        )
    except ARCHIVE_READ_ERRORS as error:
        yield {"problem": f"{type(error).__name__}: {error}"}
        return
    line_no = 1
    for text in blocks:
        yield {"member_name": name, "first_line_no": line_no, "text": text}
        line_no += text.count("\n") + 1
    if line_no == 1:
        yield {"member_name": name}


def _read_verified_text(
    archive: zipfile.ZipFile, member_pattern: str, block_chars: int, marked: bool
) -> tuple[str, Iterable[str]]:
    """Return the matching member's name and blocks. Read everything first, as corruption may only surface at EOF."""
    members = archive.infolist()
    target_member = next(
        (member for member in members if fnmatchcase(member.filename, member_pattern)),
        None,
    )
    if target_member is None:
        raise zipfile.BadZipFile(f"no member matches {member_pattern}")
    for member in members:
        if member is not target_member:
            # Opening a member raises RuntimeError if it is encrypted or uses an unsupported compression method.
            with suppress(RuntimeError):
                _drain_stream(archive.open(member))
    encoding = _detect_bom_encoding(archive, target_member) if marked else "utf-8"
    blocks = _iter_text_blocks(archive, target_member, encoding, block_chars)
    if target_member.file_size <= MAX_BUFFERED_BLOCKS * block_chars:
        return target_member.filename, list(blocks)
    _drain_stream(io.TextIOWrapper(archive.open(target_member), encoding, newline="\n"))
    return target_member.filename, blocks


def _detect_bom_encoding(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> str:
    with archive.open(member) as stream:
        return (
            "utf-16"
            if stream.read(2) in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)
            else "utf-8-sig"
        )


def _drain_stream(stream: io.IOBase) -> None:
    with stream:
        while stream.read(BLOCK_CHARS):
            pass


def _iter_text_blocks(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo, encoding: str, block_chars: int
) -> Iterator[str]:
    """Yield blocks of whole lines, normalizing CRLF and CR to LF and stripping each block's trailing newline."""
    with io.TextIOWrapper(archive.open(member), encoding) as stream:
        while block := stream.read(block_chars):
            yield (block + stream.readline()).removesuffix("\n")
