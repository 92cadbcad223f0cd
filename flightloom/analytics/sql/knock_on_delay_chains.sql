-- Runs of an aircraft's flights that pass a delay on.
-- uses: current_flights
WITH legs AS (
    SELECT *, row_number() OVER rotation AS leg,
           coalesce(lag(dest) OVER rotation = origin AND lag(arr_delay) OVER rotation >= 15 AND dep_delay >= 15, false)
               AS inherits
    FROM (SELECT *, upper(trim(tail_num, ' ')) AS aircraft FROM current_flights)
    WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL
      AND regexp_full_match(crs_dep_time, '\d{4}') AND aircraft <> ''
    WINDOW rotation AS (PARTITION BY aircraft, fl_date ORDER BY crs_dep_time, report_id)
)
SELECT arg_min(report_id, leg) AS root_report_id, aircraft, fl_date, arg_min(arr_delay, leg) AS root_arr_delay,
       count(*) - 1 AS later_flights, (sum(dep_delay) FILTER (inherits))::BIGINT AS later_delay_minutes,
       arg_max(report_id, leg) AS last_report_id
FROM (SELECT *, count(*) FILTER (NOT inherits) OVER (PARTITION BY aircraft, fl_date ORDER BY leg) AS chain_no FROM legs)
GROUP BY aircraft, fl_date, chain_no
HAVING count(*) > 1
