-- The flights that the feed tells of at both ends or at only one.
SELECT fl_date, unique_carrier,
       count(*) FILTER (departures > 0 AND arrivals > 0) AS complete,
       count(*) FILTER (arrivals = 0) AS departure_only,
       count(*) FILTER (departures = 0) AS arrival_only,
       count(*) FILTER (departures > 1 OR arrivals > 1) AS republished
FROM (
    SELECT fl_date, unique_carrier, fl_num, origin,
           count(DISTINCT message_id) FILTER (event = 'departed') AS departures,
           count(DISTINCT message_id) FILTER (event = 'arrived') AS arrivals
    FROM event_feed
    GROUP BY ALL
    HAVING departures + arrivals > 0
)
GROUP BY ALL
