-- The latitude and longitude of each airport version, as text.
-- uses: airport_fields
SELECT f[1] AS airport_seq_id, f[22] AS latitude, f[27] AS longitude
FROM airport_fields
QUALIFY line_no = max(line_no) OVER (PARTITION BY f[1])
