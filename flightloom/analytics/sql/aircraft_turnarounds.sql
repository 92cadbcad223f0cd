-- Each aircraft's time on the ground between its flights.
-- uses: flight_events
SELECT report_id, lead(report_id) OVER legs AS next_report_id, aircraft, dest AS airport,
       ((epoch(lead(dep_time) OVER legs) - epoch(notify_time)) / 60)::BIGINT AS ground_minutes,
       lead(origin) OVER legs = dest AS same_airport
FROM (SELECT *, upper(trim(tail_num, ' ')) AS aircraft FROM flight_events)
WHERE event = 'arrived' AND dep_time IS NOT NULL AND aircraft <> ''
WINDOW legs AS (PARTITION BY aircraft ORDER BY dep_time, report_id)
QUALIFY next_report_id IS NOT NULL
