"""Pure-Python reference ingest that processes one archive at a time, used to verify the Spark jobs."""

import io
import re
import zipfile

from flightloom.layout import HEADER


def stem(path: str) -> str:
    return path.split("/")[-1].split(".")[0]


def month(path: str) -> str | None:
    digits = re.match("[0-9]*", stem(path)).group()
    return (
        f"{digits[:4]}{int(digits[4:]):02d}"
        if len(digits) in (5, 6) and 1 <= int(digits[4:]) <= 12
        else None
    )


def read_zip_member(content: bytes, suffix: str = "") -> tuple[str, list[str]] | None:
    """Return the name and lines of the first member ending in ``suffix``, or None if missing or unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        name = [name for name in archive.namelist() if name.endswith(suffix)][0]
        return name, [line.decode() for line in archive.read(name).splitlines()]
    except (zipfile.BadZipFile, IndexError, UnicodeDecodeError):
        return None


def clean_line(line: str) -> str:
    return re.sub(r',*\s*\Z|"', "", line)


def clean_lightly(line: str) -> str:
    return re.sub(r',\Z|"', "", line)


def flight_rows(lines) -> list[str]:
    return [
        line
        for line in lines
        if line.count(",") == 26 and not line.startswith("FL_DATE,")
    ]


def sort_by_modified_time(archives: list[dict]) -> list[dict]:
    return sorted(
        archives, key=lambda archive: (archive["modified_at"], archive["archive_path"])
    )


def reference_backfill(
    archives: list[dict],
) -> tuple[list[tuple], dict[str, list[str]]]:
    """Return a status row for each archive and the landed flight rows keyed by file stem."""
    statuses, landed = [], {}
    for archive in reversed(sort_by_modified_time(archives)):
        path, member = archive["archive_path"], read_zip_member(archive["zip_bytes"])
        lines = [clean_line(line) for line in member[1]] if member else []
        skip_conditions = {
            "no_month": not month(path),
            "unreadable": not member,
            "unexpected_format": [line.strip() for line in lines[:1]] != [HEADER],
            "data_unavailable": len(lines) < 2,
            "superseded": stem(path) in landed,
        }
        if skip_reason := next(
            (name for name, applies in skip_conditions.items() if applies), None
        ):
            statuses.append((path, month(path), skip_reason, 0, 0))
        else:
            rows = landed[stem(path)] = flight_rows(lines)
            statuses.append(
                (
                    path,
                    month(path),
                    "landed",
                    len(rows),
                    len(lines) - 1 - len(flight_rows(lines[1:])),
                )
            )
    return statuses, landed


def group_lines_by_stem(lines: list[dict]) -> dict[str, list[str]]:
    """Group a line table's flight rows by file stem, ordered by file path and line number."""
    rows_by_stem = {}
    for line in sorted(lines, key=lambda line: (line["file_path"], line["line_no"])):
        rows_by_stem.setdefault(stem(line["file_path"]), []).extend(
            flight_rows([line["line_text"]])
        )
    return rows_by_stem
