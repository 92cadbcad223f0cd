-- Every event as a row of the event table.
-- uses: line_events
SELECT * EXCLUDE (
    file_path, line_no, dep_airport_lat, dep_airport_lon, dep_airport_tz,
    arr_airport_lat, arr_airport_lon, arr_airport_tz, event, notify_time
) REPLACE (
    fl_date::DATE AS fl_date,
    origin_airport_seq_id::BIGINT AS origin_airport_seq_id,
    dest_airport_seq_id::BIGINT AS dest_airport_seq_id,
    CASE WHEN regexp_full_match(dep_delay, '-?\d+(\.\d+)?') THEN dep_delay::DOUBLE END AS dep_delay,
    CASE WHEN regexp_full_match(taxi_out, '-?\d+(\.\d+)?') THEN taxi_out::DOUBLE END AS taxi_out,
    CASE WHEN regexp_full_match(taxi_in, '-?\d+(\.\d+)?') THEN taxi_in::DOUBLE END AS taxi_in,
    CASE WHEN regexp_full_match(arr_delay, '-?\d+(\.\d+)?') THEN arr_delay::DOUBLE END AS arr_delay,
    CASE WHEN regexp_full_match(distance, '-?\d+(\.\d+)?') THEN distance::DOUBLE END AS distance
),
dep_airport_lat::DOUBLE AS dep_airport_lat,
dep_airport_lon::DOUBLE AS dep_airport_lon,
epoch(fl_date::TIMESTAMP) - epoch(timezone(dep_airport_tz, fl_date::TIMESTAMP)) AS dep_airport_tzoffset,
arr_airport_lat::DOUBLE AS arr_airport_lat,
arr_airport_lon::DOUBLE AS arr_airport_lon,
epoch(fl_date::TIMESTAMP) - epoch(timezone(arr_airport_tz, fl_date::TIMESTAMP)) AS arr_airport_tzoffset,
event,
notify_time,
array_to_string([coalesce(field, '') FOR field IN [
    fl_date, unique_carrier, airline_id, carrier, fl_num, origin_airport_id, origin_airport_seq_id,
    origin_city_market_id, origin, dest_airport_id, dest_airport_seq_id, dest_city_market_id, dest,
    timezone('UTC', crs_dep_time)::VARCHAR, timezone('UTC', dep_time)::VARCHAR, dep_delay, taxi_out,
    timezone('UTC', wheels_off)::VARCHAR, timezone('UTC', wheels_on)::VARCHAR, taxi_in,
    timezone('UTC', crs_arr_time)::VARCHAR, timezone('UTC', arr_time)::VARCHAR, arr_delay, cancelled,
    cancellation_code, diverted, distance, dep_airport_lat, dep_airport_lon, dep_airport_tz,
    arr_airport_lat, arr_airport_lon, arr_airport_tz, event, timezone('UTC', notify_time)::VARCHAR
]], ',') AS event_data
FROM line_events
