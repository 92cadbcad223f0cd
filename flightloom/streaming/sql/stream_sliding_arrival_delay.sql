-- Each airport's arrival delay over an hour, every five minutes.
-- uses: messages
SELECT dest, to_timestamp(step * 300) AS window_start, to_timestamp(step * 300 + 3600) AS window_end,
       count(*) AS arrivals, avg(arr_delay) AS mean_arr_delay, max(arr_delay) AS max_arr_delay
FROM (
    SELECT dest, arr_delay, floor(epoch(notify_time) / 300) - unnest(range(12)) AS step
    FROM messages WHERE event = 'arrived' AND arr_delay IS NOT NULL
)
GROUP BY dest, step
