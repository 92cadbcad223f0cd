"""Time zone names and offsets."""

import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, from_utc_timestamp, least, lit, lpad, when

from flightloom.functions.instants import MINUTE, elapsed_micros, whole_units


def zone_names(spark: SparkSession) -> set[str]:
    """Return the zone IDs in the JVM time zone database that Spark uses for conversions."""
    java = spark._jvm.java
    return set(
        java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(",")
    )


def standard_offset(zone: Column, year: int) -> Column:
    """Return the smaller of a zone's UTC offsets on January 1 and July 1, formatted like ``-0600``."""
    timestamps = [
        lit(datetime.datetime(year, month, 1, tzinfo=datetime.UTC)) for month in (1, 7)
    ]
    minutes = whole_units(
        least(*(elapsed_micros(ts, from_utc_timestamp(ts, zone)) for ts in timestamps)),
        MINUTE,
    )
    hhmm = whole_units(F.abs(minutes), 60) * 100 + F.abs(minutes) % 60
    return concat(
        when(minutes < 0, "-").otherwise("+"), lpad(hhmm.cast("string"), 4, "0")
    )
