-- Runs of consecutive bad days at each airport.
-- uses: current_flights
WITH bad_days AS (
    SELECT origin, fl_date, count(*) AS flights, count(*) FILTER (cancelled = 1 OR dep_delay >= 15) AS disrupted
    FROM current_flights GROUP BY ALL HAVING 3 * disrupted >= flights
),
marked AS (
    SELECT *, lag(fl_date) OVER (PARTITION BY origin ORDER BY fl_date) IS DISTINCT FROM fl_date - 1 AS is_first
    FROM bad_days
)
SELECT origin, first_date, max(fl_date) AS last_date, count(*)::INT AS day_count,
       sum(flights)::BIGINT AS flights, sum(disrupted)::BIGINT AS disrupted_flights
FROM (SELECT *, max(fl_date) FILTER (is_first) OVER (PARTITION BY origin ORDER BY fl_date) AS first_date FROM marked)
GROUP BY ALL
HAVING count(*) >= 2
