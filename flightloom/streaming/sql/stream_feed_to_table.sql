-- Each message once, with how late it came.
-- uses: messages
SELECT message_id, event, notify_time, fl_date, unique_carrier, fl_num, origin, dest,
       timezone('UTC', notify_time)::DATE AS event_day,
       floor((epoch_us(received_at) - epoch_us(notify_time)) / 1e6)::BIGINT AS lag_seconds,
       lag_seconds > 3600 AS is_late
FROM messages
