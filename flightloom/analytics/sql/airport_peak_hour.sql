-- Each airport's busiest 60 minutes of every month.
-- uses: flight_events
WITH loads AS (
    SELECT if(event = 'departed', origin, dest) AS airport, notify_time,
           count(*) OVER (PARTITION BY airport ORDER BY epoch_us(notify_time)
                          RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS next_hour
    FROM flight_events
)
SELECT airport, strftime(timezone('UTC', notify_time), '%Y%m') AS ym, count(*) AS movements,
       max(next_hour) AS peak_movements, first(notify_time ORDER BY next_hour DESC, notify_time) AS peak_start
FROM loads
GROUP BY ALL
