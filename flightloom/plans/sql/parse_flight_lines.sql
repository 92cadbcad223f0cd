-- The fields of every landed flight row, null where empty.
SELECT file_path, line_no,
       f[1] AS fl_date, f[2] AS unique_carrier, f[3] AS airline_id, f[4] AS carrier, f[5] AS fl_num,
       f[6] AS origin_airport_id, f[7] AS origin_airport_seq_id, f[8] AS origin_city_market_id,
       f[9] AS origin, f[10] AS dest_airport_id, f[11] AS dest_airport_seq_id, f[12] AS dest_city_market_id,
       f[13] AS dest, f[14] AS crs_dep_time, f[15] AS dep_time, f[16] AS dep_delay, f[17] AS taxi_out,
       f[18] AS wheels_off, f[19] AS wheels_on, f[20] AS taxi_in, f[21] AS crs_arr_time, f[22] AS arr_time,
       f[23] AS arr_delay, f[24] AS cancelled, f[25] AS cancellation_code, f[26] AS diverted,
       f[27] AS distance
FROM (SELECT *, [nullif(field, '') FOR field IN string_split(line_text, ',')] AS f FROM flight_lines)
WHERE len(f) = 27 AND f[1] IS DISTINCT FROM 'FL_DATE'
