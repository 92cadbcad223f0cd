-- Flights whose arrival was not heard of in time.
-- uses: messages
WITH departures AS (
    SELECT fl_date, unique_carrier, fl_num, origin, dest,
           notify_time + to_microseconds(epoch_us(crs_arr_time) - epoch_us(crs_dep_time)) + to_minutes(30) AS due_at
    FROM messages
    WHERE event = 'departed'
    QUALIFY row_number() OVER (
        PARTITION BY fl_date, unique_carrier, fl_num, origin ORDER BY received_at, message_id
    ) = 1
),
arrivals AS (
    SELECT fl_date, unique_carrier, fl_num, origin, min(received_at) AS resolved_at
    FROM messages WHERE event = 'arrived' GROUP BY ALL
)
SELECT * FROM departures LEFT JOIN arrivals USING (fl_date, unique_carrier, fl_num, origin)
WHERE due_at < (SELECT max(received_at) FROM messages) AND (resolved_at IS NULL OR resolved_at > due_at)
