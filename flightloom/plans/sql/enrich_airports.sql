-- Every landed flight row with both of its airports, where they have a zone.
-- uses: parse_flight_lines, assign_time_zones
SELECT flight.*,
       dep.latitude AS dep_airport_lat, dep.longitude AS dep_airport_lon, dep.tz AS dep_airport_tz,
       arr.latitude AS arr_airport_lat, arr.longitude AS arr_airport_lon, arr.tz AS arr_airport_tz
FROM parse_flight_lines flight
LEFT JOIN assign_time_zones dep ON dep.airport_seq_id = origin_airport_seq_id AND dep.tz IS NOT NULL
LEFT JOIN assign_time_zones arr ON arr.airport_seq_id = dest_airport_seq_id AND arr.tz IS NOT NULL
