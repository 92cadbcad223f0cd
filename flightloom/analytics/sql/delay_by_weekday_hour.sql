-- Departure delay per airport, local weekday and hour.
-- uses: current_flights
SELECT origin, isodow(scheduled)::INT AS day_of_week, hour(scheduled)::INT AS local_hour, count(*) AS flights,
       avg((dep_delay >= 15)::INT) AS late_share, avg(dep_delay) AS mean_dep_delay, avg(taxi_out) AS mean_taxi_out
FROM (
    SELECT *, fl_date + to_minutes(crs_dep_time[1:2]::INT * 60 + crs_dep_time[3:4]::INT) AS scheduled
    FROM current_flights
    WHERE dep_delay IS NOT NULL AND regexp_full_match(crs_dep_time, '\d{4}')
)
GROUP BY ALL
