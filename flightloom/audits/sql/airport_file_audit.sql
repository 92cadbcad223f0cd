-- Faults of the airport file, each with the landed flight rows that name the version.
-- uses: load_airports
WITH edges AS (
    SELECT polygon_id, tz, least(here, ahead) AS south, greatest(here, ahead) AS north
    FROM (
        SELECT *, {'lat': lat, 'lon': lon} AS here,
               lead({'lat': lat, 'lon': lon}) OVER (PARTITION BY polygon_id, ring_no ORDER BY vertex_no) AS ahead
        FROM zone_vertices
    )
), zones AS (
    SELECT airport_seq_id, min(tz) AS tz
    FROM (
        SELECT airport_seq_id, tz FROM load_airports JOIN edges ON south.lat <= latitude AND latitude < north.lat
        WHERE south.lon + (latitude - south.lat) * (north.lon - south.lon) / (north.lat - south.lat) > longitude
        GROUP BY airport_seq_id, polygon_id, tz HAVING count(*) % 2 = 1
    )
    GROUP BY ALL
), offsets AS (
    SELECT airport_seq_id, (min(epoch(timezone(tz, instant)) - epoch(instant)) / 60)::INT AS minutes
    FROM zones, (VALUES (TIMESTAMPTZ '2015-01-01 00:00:00+00'), (TIMESTAMPTZ '2015-07-01 00:00:00+00')) probes(instant)
    GROUP BY ALL
), periods AS (
    SELECT airport_seq_id, start_date - max(coalesce(thru_date, DATE '9999-12-31')) OVER (
        PARTITION BY airport_id ORDER BY start_date, airport_seq_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS days_after
    FROM load_airports
    WHERE airport_id IS NOT NULL AND start_date <= coalesce(thru_date, start_date)
), findings AS (
    SELECT airport_seq_id, airport_id, unnest([
        CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'coordinates'
             WHEN minutes IS NULL THEN 'no_zone'
             WHEN utc_variation IS DISTINCT FROM printf('%+05d', minutes // 60 * 100 + minutes % 60) THEN 'offset' END,
        CASE WHEN start_date IS NULL OR start_date > thru_date THEN 'dates'
             WHEN days_after <= 0 THEN 'overlap' WHEN days_after >= 2 THEN 'gap' END
    ]) AS finding
    FROM load_airports LEFT JOIN offsets USING (airport_seq_id) LEFT JOIN periods USING (airport_seq_id)
), named AS (
    SELECT unnest(list_distinct([fields[7], fields[11]])) AS named_id
    FROM (SELECT string_split(line_text, ',') AS fields FROM flight_lines)
    WHERE len(fields) = 27 AND fields[1] <> 'FL_DATE'
)
SELECT airport_seq_id, finding, airport_id, count(named_id) AS flight_rows
FROM findings LEFT JOIN named ON named_id = airport_seq_id::VARCHAR
WHERE finding IS NOT NULL
GROUP BY ALL
