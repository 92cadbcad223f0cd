-- The clocks for which the midnight rule and the wall clock disagree.
-- uses: enrich_airports, rejected_flight_lines
WITH usable AS (
    SELECT * FROM enrich_airports ANTI JOIN rejected_flight_lines USING (file_path, line_no)
),
readings AS MATERIALIZED (
    SELECT file_path, line_no, clock_name, fl_date::TIMESTAMP AS midnight,
           if(clock_name IN ('crs_dep_time', 'dep_time', 'wheels_off'), dep_airport_tz, arr_airport_tz) AS tz,
           to_minutes(clock[1:2]::INT * 60 + clock[3:4]::INT) AS since_midnight
    FROM usable
    UNPIVOT (clock FOR clock_name IN (crs_dep_time, dep_time, wheels_off, wheels_on, crs_arr_time, arr_time))
)
SELECT file_path, line_no, clock_name, tz,
       timezone(tz, midnight) + since_midnight AS midnight_time, timezone(tz, midnight + since_midnight) AS wall_time
FROM readings
WHERE midnight_time <> wall_time
