-- On-time figures by carrier and month, with totals.
-- uses: current_flights
SELECT CASE grouping(unique_carrier, ym) WHEN 0 THEN 'carrier_month' WHEN 1 THEN 'carrier' WHEN 2 THEN 'month'
            ELSE 'all' END AS grain,
       coalesce(unique_carrier, 'ALL') AS unique_carrier, coalesce(ym, 'ALL') AS ym,
       count(*) AS flights, count(*) FILTER (cancelled = 1) AS cancelled_flights,
       count(*) FILTER (diverted = 1) AS diverted_flights, count(arr_delay) AS arrivals,
       avg((arr_delay < 15)::INT) AS on_time_share, avg(arr_delay) AS mean_arr_delay
FROM current_flights
GROUP BY CUBE (unique_carrier, ym)
HAVING count(*) > 0
