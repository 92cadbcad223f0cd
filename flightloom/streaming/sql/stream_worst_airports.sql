-- The five airports with the most departure delay in each hour.
-- uses: messages
WITH departures AS (
    SELECT * FROM messages
    WHERE event = 'departed'
    QUALIFY row_number() OVER (
        PARTITION BY fl_date, unique_carrier, fl_num, origin ORDER BY received_at DESC, message_id DESC
    ) = 1
)
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY sum(dep_delay) DESC, origin))::INT AS place,
       origin, count(*) AS delayed_flights, sum(dep_delay) AS delay_minutes
FROM departures
WHERE dep_delay > 0
GROUP BY hour_start, origin
QUALIFY place <= 5
