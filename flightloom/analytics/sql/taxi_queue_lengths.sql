-- How many other flights were taxiing out when each one left the gate.
-- uses: current_arrivals
SELECT flight.message_id, origin, flight.dep_time, flight.taxi_out, count(*) - 1 AS queue_length
FROM current_arrivals flight JOIN current_arrivals other USING (origin)
WHERE flight.dep_time < flight.wheels_off AND other.dep_time <= flight.dep_time AND other.wheels_off > flight.dep_time
GROUP BY ALL
