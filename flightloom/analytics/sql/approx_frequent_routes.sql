-- The routes with at least a quarter of a percent of all late arrivals.
SELECT origin, dest, count(*) AS late_estimate, (sum(count(*)) OVER ())::BIGINT AS late_total
FROM ontime_reports
WHERE arr_delay >= 15
GROUP BY origin, dest
QUALIFY late_estimate * 400 >= late_total
