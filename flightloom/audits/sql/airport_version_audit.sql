-- Flight ends that name another airport version than the valid one.
-- uses: load_airports
WITH ends AS (
    SELECT fl_date, origin_airport_id AS airport_id, origin_airport_seq_id AS named_seq_id FROM ontime_reports
    UNION ALL
    SELECT fl_date, dest_airport_id, dest_airport_seq_id FROM ontime_reports
),
with_valid_version AS (
    SELECT *,
           coalesce((SELECT airport_seq_id::VARCHAR FROM load_airports version
                     WHERE version.airport_id = ends.airport_id
                       AND start_date <= fl_date AND (thru_date IS NULL OR thru_date >= fl_date)
                     ORDER BY start_date DESC, airport_seq_id DESC LIMIT 1), 'none') AS valid_seq_id
    FROM ends
    WHERE airport_id IS NOT NULL
)
SELECT airport_id, named_seq_id, valid_seq_id,
       count(*) AS end_count, min(fl_date) AS first_date, max(fl_date) AS last_date
FROM with_valid_version
WHERE named_seq_id <> valid_seq_id
GROUP BY ALL
