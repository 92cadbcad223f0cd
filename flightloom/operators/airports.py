"""Parse the airport file into airport versions and resolve the time zone of each."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, get, lit, size, when

from flightloom.functions import text
from flightloom.functions.geo import parse_latitude, parse_longitude
from flightloom.functions.zones import zone_names
from flightloom.layout import AIRPORT_FIELDS
from flightloom.operators.latest import latest_per_key
from flightloom.operators.partitioning import with_join_hint, estimate_row_bytes
from flightloom.operators.polygons import label_points
from flightloom.workspace import materialize, materialize_and_measure

VERSION_FIELDS = (
    "airport_id",
    "airport",
    "airport_name",
    "city_name",
    "country_code",
    "state_code",
    "city_market_id",
    "latitude",
    "longitude",
    "utc_variation",
    "start_date",
    "thru_date",
    "is_closed",
    "is_latest",
)
FALLBACK_TIME_ZONE = "UTC"


def parse_airport_lines(
    lines: DataFrame, field_names: Sequence[str] = AIRPORT_FIELDS
) -> DataFrame:
    """Parse airport version lines into ``line_no``, ``airport_seq_id`` and the requested string fields.

    A valid line starts with a numeric ID and has every field up to the longitude, so headers, blank
    lines and truncated lines are dropped. Empty and missing fields become null.
    """
    fields = col("fields")
    field_exprs = {
        name: text.empty_to_null(text.unquote(get(fields, AIRPORT_FIELDS.index(name))))
        for name in ("airport_seq_id", *field_names)
    }
    return (
        lines.select(
            "line_no",
            text.evaluate_once(text.split_quoted_fields(col("line_text"))).alias(
                "fields"
            ),
        )
        .filter(size(fields) > AIRPORT_FIELDS.index("longitude"))
        .withColumns(field_exprs)
        .filter(col("airport_seq_id").rlike(text.ID_PATTERN))
        .drop("fields")
    )


def parse_airport_versions(lines: DataFrame) -> DataFrame:
    """Return one typed row per airport version, keeping the last line among duplicates."""
    parsers = {
        "airport_seq_id": text.parse_id,
        "latitude": parse_latitude,
        "longitude": parse_longitude,
        "start_date": text.parse_date,
        "thru_date": text.parse_date,
        "is_closed": _parse_flag,
        "is_latest": _parse_flag,
    }
    versions = parse_airport_lines(lines, VERSION_FIELDS)
    typed_versions = versions.withColumns(
        {name: parse(col(name)) for name, parse in parsers.items()}
    )
    return latest_per_key(typed_versions, ["airport_seq_id"], ["line_no"]).drop(
        "line_no"
    )


def _parse_flag(text: Column) -> Column:
    return when(text.isin("0", "1"), text == "1")


def parse_airport_coordinates(lines: DataFrame) -> DataFrame:
    """Return ``(airport_seq_id, latitude, longitude)`` for each version as raw strings."""
    coordinates = parse_airport_lines(lines, ["latitude", "longitude"])
    return latest_per_key(coordinates, ["airport_seq_id"], ["line_no"]).drop("line_no")


def resolve_zones_from_boundaries(
    lines: DataFrame, zone_vertices: DataFrame
) -> DataFrame:
    """Add ``tz`` to the output of :func:`parse_airport_coordinates` using a point-in-polygon lookup.

    Points outside every zone boundary fall back to UTC. Missing or invalid coordinates get a null zone.
    The file's fixed UTC offset is ignored because it does not account for daylight saving time.
    """
    coordinates = parse_airport_coordinates(lines)
    points = coordinates.withColumns(
        {
            "lat": parse_latitude(col("latitude")),
            "lon": parse_longitude(col("longitude")),
        }
    )
    has_coordinates = col("lat").isNotNull() & col("lon").isNotNull()
    zone = when(has_coordinates, coalesce("tz", lit(FALLBACK_TIME_ZONE)))
    return label_points(points, zone_vertices, "tz").select(
        *coordinates.columns, zone.alias("tz")
    )


def resolve_zones_from_list(lines: DataFrame, zone_list: DataFrame) -> DataFrame:
    """Like :func:`resolve_zones_from_boundaries`, but look up ``tz`` by ``airport_id`` in ``zone_list``.

    Coordinates do not affect the lookup and are set to null unless they are decimal strings. Unlisted
    airports get a null zone, and an airport listed with conflicting zones raises ``ValueError``.
    """
    zone_lookup = materialize(zone_list.select("airport_id", "tz").dropna().distinct())
    if (
        conflict := zone_lookup.groupBy("airport_id")
        .count()
        .filter(col("count") > 1)
        .first()
    ):
        raise ValueError(
            f"airport {conflict.airport_id} is listed with {conflict['count']} time zones"
        )
    _validate_time_zones(
        lines.sparkSession, zone_lookup.agg(collect_set("tz")).first()[0]
    )
    coord_cols = ("latitude", "longitude")
    versions = latest_per_key(
        parse_airport_lines(lines, ["airport_id", *coord_cols]),
        ["airport_seq_id"],
        ["line_no"],
    )
    coord_exprs = (
        when(col(name).rlike(text.DECIMAL_PATTERN), col(name)).alias(name)
        for name in coord_cols
    )
    return versions.join(zone_lookup, "airport_id", "left").select(
        "airport_seq_id", *coord_exprs, "tz"
    )


def build_airport_lookup(zones: DataFrame) -> DataFrame:
    """Materialize the rows of :func:`resolve_zones_from_boundaries` that have a zone, for joining to flights.

    Unknown zone names raise ``ValueError`` here, before any job has written output.
    """
    lookup, metrics = materialize_and_measure(
        zones.filter(col("tz").isNotNull()),
        size=F.sum(estimate_row_bytes(zones)),
        zones=collect_set("tz"),
    )
    _validate_time_zones(zones.sparkSession, metrics["zones"])
    return with_join_hint(lookup, metrics["size"])


def _validate_time_zones(spark: SparkSession, zones: Sequence[str]) -> None:
    if unknown_zones := sorted(set(zones) - zone_names(spark)):
        raise ValueError(f"unknown time zones: {', '.join(unknown_zones)}")


def join_airports(
    flights: DataFrame, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the coordinates and time zone of the origin (``dep_airport_*``) and destination (``arr_airport_*``).

    Each flight references a specific airport version, so an equi-join is sufficient. Flights with
    an unknown airport get nulls, or are dropped if ``how`` is ``"inner"``.
    """
    for endpoint, prefix in (("origin", "dep"), ("dest", "arr")):
        join_key = f"{endpoint}_airport_seq_id"
        airports = lookup.select("airport_seq_id", "latitude", "longitude", "tz").toDF(
            join_key,
            f"{prefix}_airport_lat",
            f"{prefix}_airport_lon",
            f"{prefix}_airport_tz",
        )
        flights = flights.join(airports, join_key, how)
    return flights
