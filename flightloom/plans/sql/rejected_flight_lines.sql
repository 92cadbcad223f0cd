-- The landed lines that cannot become a flight, with the first reason that applies.
-- uses: assign_time_zones
WITH screened AS (
    SELECT file_path, line_no,
           CASE WHEN f[1] = 'FL_DATE' THEN 'header'
                WHEN len(f) <> 27 THEN 'width'
                WHEN NOT regexp_full_match(f[1], '\d{4}-\d\d-\d\d') OR try_cast(f[1] AS DATE) IS NULL THEN 'date'
                WHEN NOT list_bool_and([regexp_full_match(f[i], '(\d{4})?') FOR i IN [14, 15, 18, 19, 21, 22]])
                    THEN 'clock'
                WHEN f[7] NOT IN (SELECT airport_seq_id FROM assign_time_zones WHERE tz IS NOT NULL)
                  OR f[11] NOT IN (SELECT airport_seq_id FROM assign_time_zones WHERE tz IS NOT NULL) THEN 'airport'
           END AS reason,
           line_text
    FROM (SELECT *, string_split(line_text, ',') AS f FROM flight_lines)
)
SELECT * FROM screened WHERE reason IS NOT NULL
