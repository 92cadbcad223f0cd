-- How well each departure delay threshold foretells a late arrival.
-- uses: current_flights
SELECT threshold::INT AS threshold,
       count(*) FILTER (dep_delay >= threshold AND arr_delay >= 15) AS true_late,
       count(*) FILTER (dep_delay >= threshold AND arr_delay < 15) AS false_late,
       count(*) FILTER (dep_delay < threshold AND arr_delay >= 15) AS missed_late,
       count(*) FILTER (dep_delay < threshold AND arr_delay < 15) AS true_on_time,
       true_late / nullif(true_late + false_late, 0) AS late_if_flagged,
       true_late / nullif(true_late + missed_late, 0) AS flagged_if_late
FROM range(61) thresholds(threshold)
LEFT JOIN (SELECT dep_delay, arr_delay, unnest(range(61)) AS threshold FROM current_flights) USING (threshold)
GROUP BY threshold
