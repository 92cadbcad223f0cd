-- Monthly cancellations at each airport by reason.
-- uses: current_flights
SELECT origin, ym, count(*) AS flights,
       count(*) FILTER (cancelled = 1 AND cancellation_code = 'A') AS by_carrier,
       count(*) FILTER (cancelled = 1 AND cancellation_code = 'B') AS by_weather,
       count(*) FILTER (cancelled = 1 AND cancellation_code = 'C') AS by_air_system,
       count(*) FILTER (cancelled = 1 AND cancellation_code = 'D') AS by_security,
       count(*) FILTER (cancelled = 1) - by_carrier - by_weather - by_air_system - by_security AS by_unknown,
       count(*) FILTER (cancelled = 1) / count(*) AS cancelled_share
FROM current_flights
GROUP BY origin, ym
