-- The corrected times against the minutes that each line reports between them.
-- uses: correct_flight_times
WITH measures AS (
    SELECT strftime(fl_date::DATE, '%Y%m') AS ym,
           unnest(['dep_delay', 'taxi_out', 'taxi_in', 'arr_delay']) AS measure,
           unnest([dep_delay, taxi_out, taxi_in, arr_delay]) AS reported,
           unnest([crs_dep_time, dep_time, wheels_on, crs_arr_time]) AS first_time,
           unnest([dep_time, wheels_off, arr_time, arr_time]) AS second_time
    FROM correct_flight_times
),
errors AS (
    SELECT ym, measure, (epoch(second_time) - epoch(first_time)) / 60 - try_cast(reported AS DOUBLE) AS error
    FROM measures
    WHERE regexp_full_match(reported, '-?\d+(\.\d+)?') AND error IS NOT NULL
)
SELECT ym, measure,
       CASE WHEN error = 0 THEN 'agrees' WHEN error % 1440 = 0 THEN 'wrong_day'
            WHEN error % 60 = 0 THEN 'wrong_hour' ELSE 'other' END AS finding,
       count(*) AS flights
FROM errors
GROUP BY ALL
