-- The separate networks within each carrier's monthly route map.
WITH RECURSIVE links AS (
    SELECT DISTINCT unique_carrier, strftime(fl_date, '%Y%m') AS ym,
           unnest([origin, dest]) AS here, unnest([dest, origin]) AS there
    FROM ontime_reports
    WHERE cancelled IS DISTINCT FROM 1
),
reached AS (
    SELECT unique_carrier, ym, here AS airport, here FROM links
    UNION
    SELECT unique_carrier, ym, airport, there FROM reached JOIN links USING (unique_carrier, ym, here)
)
SELECT unique_carrier, ym, airport, min(here) AS network, count(*) AS network_size FROM reached GROUP BY ALL
