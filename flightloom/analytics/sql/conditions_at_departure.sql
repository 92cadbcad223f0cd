-- What was known about both airports at the moment of each departure.
WITH departures AS (SELECT DISTINCT * FROM event_feed WHERE event = 'departed'),
arrivals AS (
    SELECT * FROM event_feed
    WHERE event = 'arrived' AND arr_delay IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dest, received_at ORDER BY message_id DESC) = 1
)
SELECT departure.message_id, departure.origin, departure.dest,
       count(departure.dep_delay) OVER last_hour AS recent_departures,
       avg(departure.dep_delay) OVER last_hour AS recent_dep_delay,
       arrival.message_id AS last_arrival_id, arrival.arr_delay AS last_arr_delay
FROM departures departure
ASOF LEFT JOIN arrivals arrival ON arrival.dest = departure.dest AND arrival.received_at < departure.received_at
WINDOW last_hour AS (
    PARTITION BY departure.origin ORDER BY epoch_us(departure.received_at)
    RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING
)
