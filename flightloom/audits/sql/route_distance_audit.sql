-- Reported distances against the arc over the straight line between the airports.
-- uses: load_airports
WITH positions AS (
    SELECT airport_seq_id::VARCHAR AS id,
           [cos(radians(latitude)) * cos(radians(longitude)), cos(radians(latitude)) * sin(radians(longitude)),
            sin(radians(latitude))] AS point
    FROM load_airports
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT origin_airport_seq_id, dest_airport_seq_id, distance, count(*) AS report_count,
       2 * 3958.8 * asin(least(any_value(list_distance(a.point, b.point)) / 2, 1)) AS great_circle_miles,
       abs(great_circle_miles - distance) > 10 AS suspect
FROM ontime_reports JOIN positions a ON a.id = origin_airport_seq_id JOIN positions b ON b.id = dest_airport_seq_id
WHERE distance IS NOT NULL
GROUP BY origin_airport_seq_id, dest_airport_seq_id, distance
