-- Each airport's departure delay over the last 7 and 28 days.
-- uses: current_flights
WITH timed AS (SELECT origin, fl_date, dep_delay FROM current_flights WHERE dep_delay IS NOT NULL),
calendar AS (
    SELECT origin, unnest(generate_series(min(fl_date), max(fl_date), INTERVAL 1 DAY))::DATE AS fl_date
    FROM timed GROUP BY origin
)
SELECT calendar.origin, calendar.fl_date,
       count(*) FILTER (timed.fl_date = calendar.fl_date) AS flights,
       count(*) FILTER (timed.fl_date > calendar.fl_date - 7) AS flights_7d,
       avg(dep_delay) FILTER (timed.fl_date > calendar.fl_date - 7) AS mean_delay_7d,
       count(dep_delay) AS flights_28d, avg(dep_delay) AS mean_delay_28d
FROM calendar
LEFT JOIN timed ON timed.origin = calendar.origin AND timed.fl_date BETWEEN calendar.fl_date - 27 AND calendar.fl_date
GROUP BY ALL
