-- Each carrier's monthly delay minutes by cause.
-- uses: current_flights
SELECT unique_carrier, ym, cause, count(*) AS flights, sum(lost)::BIGINT AS delay_minutes,
       sum(lost) / sum(sum(lost)) OVER (PARTITION BY unique_carrier, ym) AS minute_share
FROM current_flights
UNPIVOT (lost FOR cause IN (carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay))
WHERE lost > 0
GROUP BY unique_carrier, ym, cause
