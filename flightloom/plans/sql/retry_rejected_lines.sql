-- Each rejected line after cleaning and padding, with the reason that then applies.
-- uses: rejected_flight_lines, assign_time_zones
WITH cleaned AS (
    SELECT file_path, line_no, reason AS first_reason,
           string_split(replace(rtrim(regexp_replace(line_text, '[\s\v\x85\pZ]+$', ''), ','), '"', ''), ',') AS fields
    FROM rejected_flight_lines
    WHERE reason <> 'header'
),
padded AS (
    SELECT *,
           [CASE WHEN len(fields) = 27 AND i IN (14, 15, 18, 19, 21, 22) AND regexp_full_match(fields[i], '\d{1,3}')
                 THEN lpad(fields[i], 4, '0') ELSE fields[i] END
            FOR i IN generate_series(1, len(fields))] AS f
    FROM cleaned
)
SELECT file_path, line_no, first_reason, array_to_string(f, ',') AS repaired_text,
       CASE WHEN f[1] = 'FL_DATE' THEN 'header'
            WHEN len(f) <> 27 THEN 'width'
            WHEN NOT regexp_full_match(f[1], '\d{4}-\d\d-\d\d') OR try_cast(f[1] AS DATE) IS NULL THEN 'date'
            WHEN NOT list_bool_and([regexp_full_match(f[i], '(\d{4})?') FOR i IN [14, 15, 18, 19, 21, 22]]) THEN 'clock'
            WHEN f[7] NOT IN (SELECT airport_seq_id FROM assign_time_zones WHERE tz IS NOT NULL)
              OR f[11] NOT IN (SELECT airport_seq_id FROM assign_time_zones WHERE tz IS NOT NULL) THEN 'airport'
       END AS final_reason
FROM padded
