-- The table that merging all reports leaves.
-- uses: current_flights
SELECT * EXCLUDE (ym) FROM current_flights
