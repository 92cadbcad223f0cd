-- Hourly departures and arrivals at each airport.
-- uses: messages
SELECT if(event = 'departed', origin, dest) AS airport, hour_start,
       count(*) FILTER (event = 'departed') AS departures, count(*) FILTER (event = 'arrived') AS arrivals,
       count(*) FILTER (event = 'departed' AND dep_delay >= 15) AS late_departures,
       count(*) FILTER (event = 'arrived' AND arr_delay >= 15) AS late_arrivals
FROM messages
WHERE event IN ('departed', 'arrived')
GROUP BY ALL
