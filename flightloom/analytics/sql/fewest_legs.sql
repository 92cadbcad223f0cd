-- The fewest legs between any two airports on one carrier.
WITH RECURSIVE routes AS (
    SELECT DISTINCT unique_carrier, origin, dest FROM ontime_reports
    WHERE cancelled IS DISTINCT FROM 1 AND origin <> dest
),
reached(unique_carrier, origin, dest, legs, first_stop) USING KEY (unique_carrier, origin, dest) AS (
    SELECT unique_carrier, origin, dest, 1, dest FROM routes
    UNION ALL
    SELECT reached.unique_carrier, reached.origin, routes.dest, min(legs) + 1, min(first_stop)
    FROM reached JOIN routes ON routes.unique_carrier = reached.unique_carrier AND routes.origin = reached.dest
    ANTI JOIN recurring.reached known
        ON known.unique_carrier = reached.unique_carrier AND known.origin = reached.origin AND known.dest = routes.dest
    WHERE routes.dest <> reached.origin
    GROUP BY ALL
)
SELECT * FROM reached
