-- Flight times moved by whole days to where the schedule and delay put them.
-- uses: correct_flight_times
WITH repaired AS (
    SELECT *,
           if(regexp_full_match(dep_delay, '-?\d+(\.\d+)?'), try_cast(dep_delay AS DOUBLE), 0) AS delay,
           dep_time + to_hours(24 * floor((epoch(crs_dep_time) + delay * 60 - epoch(dep_time)) / 86400 + 0.5)::BIGINT)
               AS left_at,
           crs_arr_time + to_hours(24 * ceil((epoch(crs_dep_time) - epoch(crs_arr_time)) / 86400)::BIGINT) AS due_at,
           arr_time + to_hours(24 * ceil((epoch(coalesce(left_at, crs_dep_time)) - epoch(arr_time)) / 86400)::BIGINT)
               AS came_at
    FROM correct_flight_times
    WHERE crs_dep_time IS NOT NULL
)
SELECT file_path, line_no, crs_dep_time, left_at AS dep_time, due_at AS crs_arr_time, came_at AS arr_time,
       [left_at, due_at, came_at]
           IS DISTINCT FROM [repaired.dep_time, repaired.crs_arr_time, repaired.arr_time] AS moved
FROM repaired
