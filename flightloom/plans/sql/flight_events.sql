-- The departure and arrival events of each flight's latest report.
-- uses: current_flights, assign_time_zones
WITH timed AS (
    SELECT flight.*,
           timezone(dep.tz, fl_date::TIMESTAMP)
               + to_minutes(try_cast(dep_time[1:2] AS INT) * 60 + try_cast(dep_time[3:4] AS INT)) AS left_at,
           timezone(arr.tz, fl_date::TIMESTAMP)
               + to_minutes(try_cast(arr_time[1:2] AS INT) * 60 + try_cast(arr_time[3:4] AS INT)) AS came_at
    FROM current_flights flight
    JOIN assign_time_zones dep ON dep.airport_seq_id = origin_airport_seq_id AND dep.tz IS NOT NULL
    JOIN assign_time_zones arr ON arr.airport_seq_id = dest_airport_seq_id AND arr.tz IS NOT NULL
    WHERE list_bool_and([regexp_full_match(coalesce(clock, ''), '(\d{4})?')
                         FOR clock IN [crs_dep_time, dep_time, wheels_off, wheels_on, crs_arr_time, arr_time]])
)
SELECT report_id, 'departed' AS event, left_at AS notify_time, fl_date, unique_carrier, fl_num, tail_num, origin, dest,
       left_at AS dep_time, dep_delay, NULL::INT AS taxi_out, NULL::INT AS arr_delay
FROM timed WHERE left_at IS NOT NULL
UNION ALL
SELECT report_id, 'arrived', if(came_at < left_at, came_at + to_hours(24), came_at),
       fl_date, unique_carrier, fl_num, tail_num, origin, dest, left_at, dep_delay, taxi_out, arr_delay
FROM timed WHERE came_at IS NOT NULL
