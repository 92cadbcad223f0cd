-- The connections that each carrier offers at an airport, and those that were missed.
-- uses: current_arrivals
WITH timed AS (
    SELECT * FROM current_arrivals
    WHERE crs_dep_time IS NOT NULL AND dep_time IS NOT NULL AND crs_arr_time IS NOT NULL AND arr_time IS NOT NULL
)
SELECT inbound.dest AS airport, inbound.unique_carrier, inbound.fl_date, count(*) AS connections,
       count(*) FILTER (outbound.dep_time < inbound.arr_time + to_minutes(30)) AS missed,
       missed / connections AS missed_share
FROM timed inbound
JOIN timed outbound ON outbound.unique_carrier = inbound.unique_carrier AND outbound.origin = inbound.dest
WHERE outbound.message_id <> inbound.message_id
  AND outbound.crs_dep_time BETWEEN inbound.crs_arr_time + to_minutes(45) AND inbound.crs_arr_time + to_minutes(120)
GROUP BY inbound.dest, inbound.unique_carrier, inbound.fl_date
