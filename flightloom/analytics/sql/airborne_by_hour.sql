-- Each carrier's flights in the air, hour by hour.
-- uses: current_arrivals
WITH hourly AS (
    SELECT *, unnest(generate_series(epoch_us(wheels_off) // 3600000000, (epoch_us(wheels_on) - 1) // 3600000000))
              * 3600000000 AS hour_us
    FROM current_arrivals
    WHERE wheels_off < wheels_on
),
pieces AS (
    SELECT unique_carrier, hour_us, message_id, greatest(epoch_us(wheels_off), hour_us) AS up_us,
           least(epoch_us(wheels_on), hour_us + 3600000000) AS down_us
    FROM hourly
),
company AS (
    SELECT piece.*, count(*) AS airborne
    FROM pieces piece JOIN pieces other USING (unique_carrier, hour_us)
    WHERE other.up_us <= piece.up_us AND piece.up_us < other.down_us
    GROUP BY ALL
)
SELECT unique_carrier, to_timestamp(hour_us // 1000000) AS hour_start, count(*) AS flights,
       max(airborne) AS peak_airborne, (sum(down_us - up_us) // 1000000)::BIGINT AS airborne_seconds
FROM company
GROUP BY unique_carrier, hour_us
