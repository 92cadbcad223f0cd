-- The events of every corrected flight. Departures lack what was not known yet.
-- uses: correct_flight_times
SELECT *, 'arrived' AS event, arr_time AS notify_time FROM correct_flight_times WHERE arr_time IS NOT NULL
UNION ALL BY NAME
SELECT * EXCLUDE (taxi_out, wheels_off, wheels_on, taxi_in, arr_time, arr_delay, diverted),
       'departed' AS event, dep_time AS notify_time
FROM correct_flight_times WHERE dep_time IS NOT NULL
