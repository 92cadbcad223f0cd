-- The fewest miles between any two airports.
WITH RECURSIVE routes AS (
    SELECT origin, dest, distance FROM ontime_reports
    WHERE distance > 0 AND origin <> dest
    GROUP BY origin, dest, distance
    QUALIFY row_number() OVER (PARTITION BY origin, dest ORDER BY count(*) DESC, distance) = 1
),
reached(origin, dest, cost) USING KEY (origin, dest) AS (
    SELECT origin, dest, [distance::BIGINT, 1] FROM routes
    UNION ALL
    SELECT offer.*
    FROM (
        SELECT reached.origin, routes.dest, min([cost[1] + distance, cost[2] + 1]) AS cost
        FROM reached JOIN routes ON routes.origin = reached.dest AND routes.dest <> reached.origin
        GROUP BY ALL
    ) offer
    LEFT JOIN recurring.reached known USING (origin, dest)
    WHERE known.cost IS NULL OR offer.cost < known.cost
)
SELECT origin, dest, cost[1] AS miles, cost[2]::INT AS legs FROM reached
