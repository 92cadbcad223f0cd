-- Errors in scheduled durations per pair of zones.
-- uses: assign_time_zones
WITH errors AS (
    SELECT dep.tz AS origin_tz, arr.tz AS dest_tz, fl_date,
           (epoch(timezone(arr.tz, fl_date::TIMESTAMP)) - epoch(timezone(dep.tz, fl_date::TIMESTAMP))) / 60
               + crs_arr_time[1:2]::INT * 60 + crs_arr_time[3:4]::INT
               - crs_dep_time[1:2]::INT * 60 - crs_dep_time[3:4]::INT - crs_elapsed_time AS raw_error
    FROM ontime_reports
    JOIN assign_time_zones dep ON dep.airport_seq_id = origin_airport_seq_id AND dep.tz IS NOT NULL
    JOIN assign_time_zones arr ON arr.airport_seq_id = dest_airport_seq_id AND arr.tz IS NOT NULL
    WHERE crs_elapsed_time IS NOT NULL
      AND regexp_full_match(crs_dep_time, '\d{4}') AND regexp_full_match(crs_arr_time, '\d{4}')
)
SELECT origin_tz, dest_tz, (raw_error - 1440 * floor((raw_error + 720) / 1440))::INT AS error_minutes,
       count(*) AS report_count, min(fl_date) AS first_date, max(fl_date) AS last_date
FROM errors
GROUP BY ALL
