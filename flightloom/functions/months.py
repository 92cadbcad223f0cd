"""Helpers for ``yyyyMM`` month strings derived from dates and file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    lit,
    lpad,
    make_date,
    regexp_extract,
    substring,
    substring_index,
    when,
)

# Matches file names whose leading digits are exactly a year and a month, with optional zero padding.
FILENAME_MONTH_PATTERN = r"\A([0-9]{4})(0?[1-9]|1[0-2])(?![0-9])"


def path_stem(path: Column) -> Column:
    """Return the base name up to its first dot, which identifies one part of a month's data."""
    return substring_index(substring_index(path, "/", -1), ".", 1)


def path_month(path: Column) -> Column:
    """Extract the month from a file name, or null if it has none: ``raw/20153-07.csv`` gives ``201503``."""
    stem = path_stem(path)
    year, month = (
        regexp_extract(stem, FILENAME_MONTH_PATTERN, group) for group in (1, 2)
    )
    return when(stem.rlike(FILENAME_MONTH_PATTERN), concat(year, lpad(month, 2, "0")))


def month_of(date: Column) -> Column:
    """Format a date as ``yyyyMM``."""
    return lpad((F.year(date) * 100 + F.month(date)).cast("string"), 6, "0")


def month_start(ym: Column) -> Column:
    """Return the first day of a ``yyyyMM`` month."""
    return make_date(
        substring(ym, 1, 4).cast("int"), substring(ym, 5, 2).cast("int"), lit(1)
    )


def months_later(ym: Column, months: int = 1) -> Column:
    """Add ``months`` to the ``yyyyMM`` month ``ym``."""
    return month_of(add_months(month_start(ym), months))
