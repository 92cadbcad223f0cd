-- The 27 flight columns of February 2016.
SELECT fl_date, unique_carrier, airline_id, carrier, fl_num, origin_airport_id, origin_airport_seq_id,
       origin_city_market_id, origin, dest_airport_id, dest_airport_seq_id, dest_city_market_id, dest,
       crs_dep_time, dep_time, dep_delay, taxi_out, wheels_off, wheels_on, taxi_in, crs_arr_time, arr_time,
       arr_delay, cancelled, cancellation_code, diverted, distance
FROM ontime_reports
WHERE year(fl_date) = 2016 AND month(fl_date) = 2
