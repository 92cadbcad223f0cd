-- Each flight's latest arrival message.
SELECT * FROM event_feed
WHERE event = 'arrived'
QUALIFY row_number() OVER (
    PARTITION BY fl_date, unique_carrier, fl_num, origin ORDER BY received_at DESC, message_id DESC
) = 1
