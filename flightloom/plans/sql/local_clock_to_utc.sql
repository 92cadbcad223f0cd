-- The six clocks of every usable line as local midnight plus elapsed time.
-- uses: enrich_airports, rejected_flight_lines
SELECT file_path, line_no,
       timezone(dep_airport_tz, fl_date::TIMESTAMP)
           + to_minutes(crs_dep_time[1:2]::INT * 60 + crs_dep_time[3:4]::INT) AS crs_dep_time,
       timezone(dep_airport_tz, fl_date::TIMESTAMP)
           + to_minutes(dep_time[1:2]::INT * 60 + dep_time[3:4]::INT) AS dep_time,
       timezone(dep_airport_tz, fl_date::TIMESTAMP)
           + to_minutes(wheels_off[1:2]::INT * 60 + wheels_off[3:4]::INT) AS wheels_off,
       timezone(arr_airport_tz, fl_date::TIMESTAMP)
           + to_minutes(wheels_on[1:2]::INT * 60 + wheels_on[3:4]::INT) AS wheels_on,
       timezone(arr_airport_tz, fl_date::TIMESTAMP)
           + to_minutes(crs_arr_time[1:2]::INT * 60 + crs_arr_time[3:4]::INT) AS crs_arr_time,
       timezone(arr_airport_tz, fl_date::TIMESTAMP)
           + to_minutes(arr_time[1:2]::INT * 60 + arr_time[3:4]::INT) AS arr_time
FROM enrich_airports ANTI JOIN rejected_flight_lines USING (file_path, line_no)
