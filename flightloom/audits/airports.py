"""Data quality audits for the airport file and the airport references in on-time reports."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    datediff,
    explode,
    inline,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from flightloom.functions.geo import great_circle_miles
from flightloom.functions.text import is_flight_row
from flightloom.functions.zones import standard_offset
from flightloom.layout import AIRPORT_VERSION_FIELDS
from flightloom.operators.flights import with_fields
from flightloom.operators.partitioning import broadcast_if_small
from flightloom.operators.polygons import label_points

DISTANCE_TOLERANCE_MILES = 10

# The file's fixed UTC offsets are validated against the time zone rules for this year.
OFFSET_YEAR = 2015


def find_invalid_airport_versions(
    versions: DataFrame, zone_vertices: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return one row per airport version and ``finding``, with a count of landed ``flight_rows`` that reference it.

    Location findings are ``coordinates`` (missing), ``no_zone`` (outside every time zone) and ``offset``
    (differs from the zone's standard offset). Validity period findings are ``dates`` (invalid range), and
    ``overlap`` or ``gap`` (relative to the airport's earlier versions).
    """
    period_cols = ("start_date", "thru_date")
    points = versions.select(
        "airport_seq_id",
        "airport_id",
        "utc_variation",
        *period_cols,
        "latitude",
        "longitude",
    )
    points_with_tz = label_points(
        points.withColumnsRenamed({"latitude": "lat", "longitude": "lon"}),
        zone_vertices,
        "tz",
    )
    location_finding = (
        when(col("lat").isNull() | col("lon").isNull(), "coordinates")
        .when(col("tz").isNull(), "no_zone")
        .when(
            ~col("utc_variation").eqNullSafe(standard_offset(col("tz"), OFFSET_YEAR)),
            "offset",
        )
    )
    end_date = coalesce("thru_date", lit(datetime.date.max))
    has_valid_dates = (col("start_date") <= end_date).eqNullSafe(True)
    window = Window.partitionBy("airport_id").orderBy("start_date", "airport_seq_id")
    valid_end_date = when(has_valid_dates & col("airport_id").isNotNull(), end_date)
    gap_days = datediff(
        "start_date",
        F.max(valid_end_date).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    period_finding = (
        when(~has_valid_dates, "dates")
        .when(gap_days <= 0, "overlap")
        .when(gap_days >= 2, "gap")
    )
    findings = points_with_tz.withColumn(
        "findings", array_compact(array(location_finding, period_finding))
    ).select("airport_seq_id", explode("findings").alias("finding"), "airport_id")
    reference_counts = (
        with_fields(
            lines.filter(is_flight_row(col("line_text"))), AIRPORT_VERSION_FIELDS
        )
        .select(
            explode(array_distinct(array(*AIRPORT_VERSION_FIELDS))).alias("named_id")
        )
        .groupBy("named_id")
        .count()
    )
    return findings.join(
        reference_counts,
        col("airport_seq_id").cast("string") == col("named_id"),
        "left",
    ).select(*findings.columns, coalesce("count", lit(0)).alias("flight_rows"))


def count_airport_version_mismatches(
    reports: DataFrame, versions: DataFrame
) -> DataFrame:
    """Count origins and destinations whose airport version differs from the one in effect on the flight date.

    References are pre-aggregated by airport and day before the join with the versions, so hub airports
    do not cause skew.
    """
    endpoints = [
        struct(
            col(f"{side}_airport_id").alias("airport_id"),
            col(f"{side}_airport_seq_id").alias("named_seq_id"),
        )
        for side in ("origin", "dest")
    ]
    daily_counts = (
        reports.select("fl_date", inline(array(*endpoints)))
        .dropna(subset=["airport_id", "named_seq_id"])
        .groupBy("airport_id", "named_seq_id", "fl_date")
        .agg(count("*").alias("ends"))
    )
    date = col("fl_date")
    is_valid = (col("start_date") <= date) & (coalesce("thru_date", date) >= date)
    ranked_versions = versions.withColumn(
        "recency",
        row_number().over(
            Window.partitionBy("airport_id").orderBy("start_date", "airport_seq_id")
        ),
    )
    valid_version = max_by("airport_seq_id", when(is_valid, col("recency")))
    return (
        daily_counts.join(ranked_versions, "airport_id", "left")
        .groupBy(*daily_counts.columns)
        .agg(coalesce(valid_version.cast("string"), lit("none")).alias("valid_seq_id"))
        .filter(col("named_seq_id") != col("valid_seq_id"))
        .groupBy("airport_id", "named_seq_id", "valid_seq_id")
        .agg(
            F.sum("ends").alias("end_count"),
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
        )
    )


def compute_distance_errors(reports: DataFrame, versions: DataFrame) -> DataFrame:
    """Compare each reported route distance with the great-circle distance between its airports."""
    coordinates = broadcast_if_small(
        versions.select(
            col("airport_seq_id").cast("string"), "latitude", "longitude"
        ).dropna()
    )
    route_cols = [*AIRPORT_VERSION_FIELDS, "distance"]
    routes = (
        reports.filter(col("distance").isNotNull())
        .groupBy(*route_cols)
        .agg(count("*").alias("report_count"))
    )
    for side in ("origin", "dest"):
        join_key = f"{side}_airport_seq_id"
        routes = routes.join(
            coordinates.toDF(join_key, f"{side}_lat", f"{side}_lon"), join_key
        )
    miles = great_circle_miles(
        col("origin_lat"), col("origin_lon"), col("dest_lat"), col("dest_lon")
    )
    return routes.select(
        *route_cols,
        "report_count",
        miles.alias("great_circle_miles"),
        (F.abs(miles - col("distance")) > DISTANCE_TOLERANCE_MILES).alias("suspect"),
    )
