-- The ten busiest city market pairs of each month.
-- uses: current_flights
WITH by_carrier AS (
    SELECT ym, least(origin_city_market_id, dest_city_market_id) AS market_a,
           greatest(origin_city_market_id, dest_city_market_id) AS market_b, unique_carrier, count(*) AS n
    FROM current_flights
    WHERE cancelled IS DISTINCT FROM 1 AND origin_city_market_id IS NOT NULL AND dest_city_market_id IS NOT NULL
    GROUP BY ALL
)
SELECT ym, (row_number() OVER (PARTITION BY ym ORDER BY sum(n) DESC, market_a, market_b))::INT AS place,
       market_a, market_b, sum(n)::BIGINT AS flights, count(*) AS carriers,
       first(unique_carrier ORDER BY n DESC, unique_carrier) AS top_carrier, max(n) / sum(n) AS top_share
FROM by_carrier
GROUP BY ym, market_a, market_b
QUALIFY place <= 10
