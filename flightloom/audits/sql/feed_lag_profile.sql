-- Percentiles of the minutes from an event to the receipt of its message.
-- uses: messages
SELECT timezone('UTC', notify_time)::DATE AS event_day, event, count(*) AS messages,
       quantile_disc(lag, 0.5) AS p50_minutes, quantile_disc(lag, 0.9) AS p90_minutes,
       quantile_disc(lag, 0.99) AS p99_minutes, max(lag) AS max_minutes
FROM (SELECT *, floor((epoch_us(received_at) - epoch_us(notify_time)) / 6e7)::BIGINT AS lag FROM messages)
GROUP BY ALL
