-- The scheduled flights that are late or cancelled more often than not.
-- uses: current_flights
SELECT unique_carrier, fl_num, origin, dest, count(*) AS flights,
       count(*) FILTER (cancelled = 1 OR arr_delay >= 15) AS bad_flights, max(arr_delay) AS worst_delay,
       first(fl_date ORDER BY arr_delay DESC, fl_date) FILTER (arr_delay IS NOT NULL) AS worst_date
FROM current_flights
GROUP BY ALL
HAVING flights >= 5 AND bad_flights > flights / 2
