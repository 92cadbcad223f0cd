-- Departure and arrival messages of one flight, at most a day apart.
-- uses: messages
SELECT dep.message_id AS departed_id, arr.message_id AS arrived_id, fl_date, unique_carrier, fl_num, origin,
       dep.notify_time AS departed_at, arr.notify_time AS arrived_at,
       (epoch_us(arrived_at) - epoch_us(departed_at)) // 60000000 AS gate_minutes,
       dep.dep_delay - arr.arr_delay AS minutes_made_up
FROM messages dep JOIN messages arr USING (fl_date, unique_carrier, fl_num, origin)
WHERE dep.event = 'departed' AND arr.event = 'arrived'
  AND arr.notify_time BETWEEN dep.notify_time AND dep.notify_time + to_hours(24)
