"""Validate local ``hhmm`` clock times and convert them to timestamps.

A clock value is a duration since local midnight rather than a time of day: ``2400`` is valid and means
midnight at the end of the day.
"""

from pyspark.sql import Column
from pyspark.sql.functions import from_utc_timestamp, substring, to_utc_timestamp, when

from flightloom.functions.instants import (
    DAY,
    MINUTE,
    elapsed_micros,
    shift,
    utc_midnight,
)
from flightloom.functions.text import join_fields


def is_clock(text: Column) -> Column:
    """Check whether the text is exactly four ASCII digits."""
    return text.rlike(r"\A[0-9]{4}\z")


def all_clocks_or_missing(*texts: Column | str) -> Column:
    """Check whether every value is null, empty or in ``hhmm`` format."""
    optional_clock = "(?:[0-9]{4})?"
    return join_fields(*texts).rlike(rf"\A{','.join([optional_clock] * len(texts))}\z")


def clock_minutes(clock: Column) -> Column:
    """Convert ``hhmm`` to minutes since midnight, or null if missing. Validate with :func:`is_clock` first."""
    return substring(clock, 1, 2).try_cast("bigint") * 60 + substring(
        clock, 3, 2
    ).try_cast("bigint")


def wall_clock_timestamp(date: Column, clock: Column) -> Column:
    """Combine ``date`` and ``clock`` into a local wall-clock timestamp, represented as if it were UTC."""
    return add_clock_to_midnight(utc_midnight(date), clock)


def wall_to_utc(reading: Column, zone: Column) -> Column:
    """Convert the wall-clock timestamp ``reading`` in ``zone`` to UTC.

    Nonexistent and ambiguous times at a DST transition are treated as standard time. Spark resolves
    ambiguous times to daylight saving time, so this first estimates the timestamp with the next day's
    offset, then applies the offset in effect at that estimate.
    """
    estimated_utc = shift(to_utc_timestamp(shift(reading, DAY), zone), -DAY)
    return shift(
        reading, elapsed_micros(from_utc_timestamp(estimated_utc, zone), estimated_utc)
    )


def local_midnight(date: Column, zone: Column) -> Column:
    """Return the UTC timestamp at which ``date`` begins in ``zone``."""
    return wall_to_utc(utc_midnight(date), zone)


def add_clock_to_midnight(midnight: Column, clock: Column) -> Column:
    """Add the hours and minutes of ``clock`` to ``midnight`` as elapsed time, ignoring any DST transition that day."""
    return shift(midnight, clock_minutes(clock) * MINUTE)


def roll_overnight(instant: Column, anchor: Column) -> Column:
    """Add 24 hours, once, if ``instant`` is strictly before ``anchor``. A null anchor leaves it unchanged."""
    return when(instant < anchor, shift(instant, DAY)).otherwise(instant)
