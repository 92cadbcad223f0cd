-- Every corrected flight as its 33-field line.
-- uses: correct_flight_times
SELECT file_path, line_no, array_to_string([coalesce(field, '') FOR field IN [
    fl_date, unique_carrier, airline_id, carrier, fl_num, origin_airport_id, origin_airport_seq_id,
    origin_city_market_id, origin, dest_airport_id, dest_airport_seq_id, dest_city_market_id, dest,
    timezone('UTC', crs_dep_time)::VARCHAR, timezone('UTC', dep_time)::VARCHAR, dep_delay, taxi_out,
    timezone('UTC', wheels_off)::VARCHAR, timezone('UTC', wheels_on)::VARCHAR, taxi_in,
    timezone('UTC', crs_arr_time)::VARCHAR, timezone('UTC', arr_time)::VARCHAR, arr_delay, cancelled,
    cancellation_code, diverted, distance, dep_airport_lat, dep_airport_lon, dep_airport_tz,
    arr_airport_lat, arr_airport_lon, arr_airport_tz
]], ',') AS line_text
FROM correct_flight_times
