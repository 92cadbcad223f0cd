"""Field lists and schemas for flight, airport and event records."""

# Flight record fields, in source file order. "crs" means scheduled.
FLIGHT_FIELDS = (
    "fl_date",
    "unique_carrier",
    "airline_id",
    "carrier",
    "fl_num",
    "origin_airport_id",
    "origin_airport_seq_id",
    "origin_city_market_id",
    "origin",
    "dest_airport_id",
    "dest_airport_seq_id",
    "dest_city_market_id",
    "dest",
    "crs_dep_time",
    "dep_time",
    "dep_delay",
    "taxi_out",
    "wheels_off",
    "wheels_on",
    "taxi_in",
    "crs_arr_time",
    "arr_time",
    "arr_delay",
    "cancelled",
    "cancellation_code",
    "diverted",
    "distance",
)
HEADER = ",".join(FLIGHT_FIELDS).upper()
HEADER_NAMES = HEADER.split(",")
FLIGHT_KEY = ("fl_date", "unique_carrier", "fl_num", "origin")

# Clock fields are hhmm strings in the local time of the origin or destination airport.
ORIGIN_CLOCKS = ("crs_dep_time", "dep_time", "wheels_off")
DEST_CLOCKS = ("wheels_on", "crs_arr_time", "arr_time")
CLOCKS = ORIGIN_CLOCKS + DEST_CLOCKS
CLOCKS_AFTER_DEPARTURE = ("wheels_off", *DEST_CLOCKS)

NUMBER_FIELDS = ("dep_delay", "taxi_out", "taxi_in", "arr_delay", "distance")
AIRPORT_VERSION_FIELDS = ("origin_airport_seq_id", "dest_airport_seq_id")
UNKNOWN_AT_DEPARTURE = (
    "taxi_out",
    "wheels_off",
    "wheels_on",
    "taxi_in",
    "arr_time",
    "arr_delay",
    "diverted",
)

# Corrected flight records add the coordinates and time zone of both airports.
CORRECTED_FIELDS = (
    *FLIGHT_FIELDS,
    "dep_airport_lat",
    "dep_airport_lon",
    "dep_airport_tz",
    "arr_airport_lat",
    "arr_airport_lon",
    "arr_airport_tz",
)

# Schema of the typed event table. UTC offsets replace time zone names, and the last column is the serialized event.
EVENT_TABLE_SCHEMA = """fl_date date, unique_carrier string, airline_id string, carrier string, fl_num string,
    origin_airport_id string, origin_airport_seq_id bigint, origin_city_market_id string, origin string,
    dest_airport_id string, dest_airport_seq_id bigint, dest_city_market_id string, dest string,
    crs_dep_time timestamp, dep_time timestamp, dep_delay double, taxi_out double, wheels_off timestamp,
    wheels_on timestamp, taxi_in double, crs_arr_time timestamp, arr_time timestamp, arr_delay double,
    cancelled string, cancellation_code string, diverted string, distance double,
    dep_airport_lat double, dep_airport_lon double, dep_airport_tzoffset double,
    arr_airport_lat double, arr_airport_lon double, arr_airport_tzoffset double,
    event string, notify_time timestamp, event_data string"""

DEPARTED = "departed"
ARRIVED = "arrived"

# A departure or arrival is late if it is delayed by at least this many minutes.
LATE_THRESHOLD_MINUTES = 15

# Airport file fields. Each record describes one version of an airport.
AIRPORT_FIELDS = (
    "airport_seq_id",
    "airport_id",
    "airport",
    "airport_name",
    "city_name",
    "area_seq_id",
    "area_id",
    "country_name",
    "country_code",
    "state_name",
    "state_code",
    "state_number",
    "city_market_seq_id",
    "city_market_id",
    "market_name",
    "market_area_seq_id",
    "market_area_id",
    "lat_degrees",
    "lat_hemisphere",
    "lat_minutes",
    "lat_seconds",
    "latitude",
    "lon_degrees",
    "lon_hemisphere",
    "lon_minutes",
    "lon_seconds",
    "longitude",
    "utc_variation",
    "start_date",
    "thru_date",
    "is_closed",
    "is_latest",
)
