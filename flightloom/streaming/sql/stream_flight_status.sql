-- Each flight's current message.
-- uses: messages
SELECT fl_date, unique_carrier, fl_num, origin, dest, event AS status, notify_time AS status_time, message_id,
       dep_delay, arr_delay, count(*) OVER flight AS message_count,
       bool_or(event = 'departed') OVER flight AS departure_seen
FROM messages
WHERE event IN ('departed', 'arrived')
WINDOW flight AS (PARTITION BY fl_date, unique_carrier, fl_num, origin)
QUALIFY row_number() OVER (flight ORDER BY event, received_at DESC, message_id DESC) = 1
