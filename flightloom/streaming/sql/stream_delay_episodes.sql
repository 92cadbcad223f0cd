-- Each airport's runs of late departures at most half an hour apart.
-- uses: messages
WITH marked AS (
    SELECT *, coalesce(notify_time > lag(notify_time) OVER airport + to_minutes(30), true) AS is_first
    FROM messages
    WHERE event = 'departed' AND dep_delay >= 15
    WINDOW airport AS (PARTITION BY origin ORDER BY notify_time)
)
SELECT origin, first_time, max(notify_time) AS last_time, count(*) AS late_departures,
       sum(dep_delay) AS delay_minutes, max(dep_delay) AS worst_delay
FROM (
    SELECT *, max(notify_time) FILTER (is_first) OVER (PARTITION BY origin ORDER BY notify_time) AS first_time
    FROM marked
)
GROUP BY ALL
