"""UTC timestamp arithmetic.

Spark's built-in date functions and interval arithmetic depend on the session time zone. These
functions use epoch microseconds, so their results are the same in every session.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_micros,
    try_add,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def shift(instant: Column, duration: Column | int) -> Column:
    """Add ``duration`` microseconds to a timestamp."""
    return timestamp_micros(unix_micros(instant) + duration)


def try_shift(instant: Column, duration: Column) -> Column:
    """Like :func:`shift`, but return null on overflow."""
    return timestamp_micros(try_add(unix_micros(instant), duration))


def elapsed_micros(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def whole_units(duration: Column, unit: int) -> Column:
    """Floor-divide ``duration`` by ``unit`` using exact integer arithmetic."""
    return call_function("div", duration - pmod(duration, lit(unit)), lit(unit))


def floor_to(instant: Column, unit: int) -> Column:
    """Truncate a timestamp to the start of its UTC hour, day or other ``unit``."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(unit)))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(whole_units(unix_micros(instant), DAY).cast("int"))


def utc_midnight(date: Column) -> Column:
    """Return the timestamp of midnight UTC at the start of ``date``."""
    return timestamp_micros(unix_date(date) * lit(DAY))


def format_utc(instant: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (epoch + unix_seconds(instant).cast("interval second")).cast("string")


def parse_utc(text: Column) -> Column:
    """Parse a timestamp written by :func:`format_utc`, returning null for invalid input."""
    return when(text != "", concat(text, lit("Z"))).try_cast("timestamp")
