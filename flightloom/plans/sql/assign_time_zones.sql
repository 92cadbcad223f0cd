-- The zone of each airport version, by counting the edges that pass east of it.
-- uses: airport_coordinates
WITH points AS (
    SELECT airport_seq_id, try_cast(longitude AS DOUBLE) AS x, try_cast(latitude AS DOUBLE) AS y
    FROM airport_coordinates
    WHERE regexp_full_match(latitude, '-?\d+(\.\d+)?') AND regexp_full_match(longitude, '-?\d+(\.\d+)?')
      AND abs(y) <= 90 AND abs(x) <= 180
),
edges AS (
    SELECT polygon_id, tz, lon AS x1, lat AS y1, lead(lon) OVER ring AS x2, lead(lat) OVER ring AS y2
    FROM zone_vertices
    WINDOW ring AS (PARTITION BY polygon_id, ring_no ORDER BY vertex_no)
),
containing AS (
    SELECT airport_seq_id, polygon_id, tz
    FROM points JOIN edges ON least(y1, y2) <= y AND y < greatest(y1, y2)
    WHERE x1 + (y - y1) * (x2 - x1) / (y2 - y1) > x
    GROUP BY ALL
    HAVING count(*) % 2 = 1
),
zones AS (
    SELECT airport_seq_id, coalesce(min(tz), 'UTC') AS tz
    FROM points LEFT JOIN containing USING (airport_seq_id)
    GROUP BY airport_seq_id
)
SELECT * FROM airport_coordinates LEFT JOIN zones USING (airport_seq_id)
