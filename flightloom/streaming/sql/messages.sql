-- The feed without redeliveries, with the UTC hour in which each event happened.
SELECT DISTINCT *, to_timestamp(floor(epoch(notify_time) / 3600) * 3600) AS hour_start FROM event_feed
