"""Coordinate parsing and great-circle distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt, when

from flightloom.functions.text import parse_number

EARTH_RADIUS_MILES = 3958.8


def parse_latitude(text: Column) -> Column:
    """Parse a latitude in decimal degrees, returning null if it is invalid or outside [-90, 90]."""
    return _null_if_out_of_range(parse_number(text), 90)


def parse_longitude(text: Column) -> Column:
    """Parse a longitude in decimal degrees, returning null if it is invalid or outside [-180, 180]."""
    return _null_if_out_of_range(parse_number(text), 180)


def _null_if_out_of_range(degrees: Column, limit: int) -> Column:
    return when(F.abs(degrees) <= limit, degrees)


def great_circle_miles(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the haversine distance in miles between two points given in degrees."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    return 2 * EARTH_RADIUS_MILES * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))
