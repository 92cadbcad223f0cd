"""Builders for small test inputs. All airports, carriers and flights are synthetic."""

import datetime
import io
import zipfile
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq

from flightloom.layout import AIRPORT_FIELDS, FLIGHT_FIELDS, HEADER
from flightloom.sources.tables import (
    AIRPORT_LINES,
    ALL_TABLES,
    FLIGHT_LINES,
    ZONE_VERTICES,
    Table,
)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
}

# Maps each airport sequence ID to the time zone of the square polygon that contains the airport.
AIRPORT_ZONES = {
    "101": "America/New_York",
    "201": "America/Los_Angeles",
    "301": "Asia/Kolkata",
    "401": "America/Havana",
    "501": "America/Sao_Paulo",
    "601": "Pacific/Auckland",
}

DEFAULT_FLIGHT = dict(
    zip(
        FLIGHT_FIELDS,
        "2015-01-05,Q1,9,Q1,70,1,101,11,EAS,2,201,22,WES,"
        "0800,0755,-5.00,12.00,0807,1050,6.00,1100,1056,-4.00,0.00,,0.00,2400.00".split(
            ","
        ),
    )
)


def utc(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def arrow_table(schema: Table | str, rows) -> pa.Table:
    """Build an Arrow table from tuples in column order or from dicts, where missing columns become null."""
    ddl = schema.schema if isinstance(schema, Table) else schema
    arrow_schema = pa.schema(
        [
            (name, ARROW_TYPES[dtype])
            for name, dtype in (field.split() for field in ddl.split(","))
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema: Table | str, rows):
    return spark.createDataFrame(arrow_table(schema, rows))


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write the given rows to a data folder and return its path. Unspecified tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            arrow_table(table, rows_by_table.get(table.name, [])),
            table.path(str(folder)),
        )
    return str(folder)


def read_stored_rows(table: Table, data_dir: str) -> list[dict]:
    return pq.read_table(table.path(data_dir)).to_pylist()


def make_flight_line(**overrides: str) -> str:
    return ",".join({**DEFAULT_FLIGHT, **overrides}.values())


def number_lines(lines, path: str = "flights/raw/201501-1.csv") -> list[tuple]:
    return [(path, line_no, text) for line_no, text in enumerate(lines, 1)]


def create_flight_lines_df(spark, *lines: str):
    return create_df(spark, FLIGHT_LINES, number_lines(lines))


def make_airport_line(
    seq_id: str, latitude: str, longitude: str, **extra_fields: str
) -> str:
    fields = dict(
        airport_seq_id=seq_id,
        latitude=latitude,
        longitude=longitude,
        city_name='"Town, XX"',
        **extra_fields,
    )
    return "".join(f"{fields.get(name, '')}," for name in AIRPORT_FIELDS)


def make_ring_rows(polygon_id: int, ring_no: int, zone: str, corners) -> list[tuple]:
    return [
        (polygon_id, ring_no, n, zone, lon, lat)
        for n, (lon, lat) in enumerate([*corners, corners[0]])
    ]


def make_square_corners(west: float, south: float, side: float) -> list[tuple]:
    return [
        (west, south),
        (west + side, south),
        (west + side, south + side),
        (west, south + side),
    ]


def make_airport_tables() -> dict[str, list]:
    """Build the airport lines and time zone boundaries that correspond to ``AIRPORT_ZONES``."""
    lines, vertices = [], []
    for n, (seq_id, zone) in enumerate(AIRPORT_ZONES.items(), 1):
        lines.append(
            (
                n,
                make_airport_line(
                    seq_id,
                    "5.50",
                    f"{20 * n + 5}.25",
                    airport_id=str(n),
                    start_date="2015-01-03",
                ),
            )
        )
        vertices += make_ring_rows(n, 0, zone, make_square_corners(20 * n, 0, 10))
    return {AIRPORT_LINES.name: lines, ZONE_VERTICES.name: vertices}


def zip_bytes(
    *members: tuple[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_flight_archive(*lines: str, header: str = HEADER) -> bytes:
    """Build an archive in the publisher's format, with quoted fields and a trailing comma on each line."""
    quoted_lines = (
        "".join(f'"{field}",' for field in line.split(",")) + "\n"
        for line in (header, *lines)
    )
    return zip_bytes(("1_ONTIME.csv", "".join(quoted_lines)))


def write_inbox(folder: Path, archives: dict[str, bytes]) -> str:
    for path, content in archives.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def count_input_file_rows(df) -> int:
    """Return the total row count of a DataFrame's Parquet input files."""
    return sum(
        pq.read_metadata(unquote(urlparse(path).path)).num_rows
        for path in df.inputFiles()
    )


@contextmanager
def unreadable(*folders: Path):
    """Temporarily corrupt the Parquet files under ``folders`` so that a job fails if it reads one."""
    originals = {
        path: path.read_bytes()
        for folder in folders
        for path in folder.rglob("*.parquet")
    }
    assert len(originals) >= len(folders)
    for path in originals:
        path.write_bytes(b"spoilt for the test")
    yield
    for path, content in originals.items():
        path.write_bytes(content)
