-- The distribution of departure delays at each airport.
-- uses: current_flights
SELECT origin, count(*) AS flights,
       quantile_disc(dep_delay, 0.5) AS p50, quantile_disc(dep_delay, 0.9) AS p90,
       quantile_disc(dep_delay, 0.99) AS p99,
       max(dep_delay) AS max_delay, avg(dep_delay) AS mean_delay, stddev_samp(dep_delay) AS stddev_delay
FROM current_flights
WHERE dep_delay IS NOT NULL
GROUP BY origin
