-- Each carrier's routes against the same month a year earlier.
-- uses: current_flights
WITH this_year AS (SELECT ym, unique_carrier, origin, dest, count(*) AS n FROM current_flights GROUP BY ALL),
year_before AS (SELECT * REPLACE ((ym::INT + 100)::VARCHAR AS ym) FROM this_year)
SELECT ym, unique_carrier, origin, dest,
       coalesce(this_year.n, 0) AS flights, coalesce(year_before.n, 0) AS flights_year_before,
       CASE WHEN year_before.n IS NULL THEN 'opened' WHEN this_year.n IS NULL THEN 'dropped'
            ELSE 'continued' END AS trend,
       coalesce(this_year.n, 0) / year_before.n AS ratio
FROM this_year FULL JOIN year_before USING (ym, unique_carrier, origin, dest)
WHERE ym IN (SELECT ym FROM this_year INTERSECT SELECT ym FROM year_before)
