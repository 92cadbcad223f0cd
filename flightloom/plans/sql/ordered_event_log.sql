-- All events numbered in time order.
-- uses: flight_events
SELECT row_number() OVER log AS event_no, timezone('UTC', notify_time)::DATE AS event_day,
       notify_time, event, report_id,
       (epoch_us(notify_time) - epoch_us(lag(notify_time) OVER log)) // 1000000 AS wait_seconds
FROM flight_events
WINDOW log AS (ORDER BY notify_time, event DESC, report_id)
