-- One typed row per airport version.
-- uses: airport_fields
SELECT f[1]::BIGINT AS airport_seq_id, f[2] AS airport_id, f[3] AS airport, f[4] AS airport_name, f[5] AS city_name,
       f[9] AS country_code, f[11] AS state_code, f[14] AS city_market_id,
       CASE WHEN regexp_full_match(f[22], '-?\d+(\.\d+)?') AND abs(try_cast(f[22] AS DOUBLE)) <= 90
            THEN f[22]::DOUBLE END AS latitude,
       CASE WHEN regexp_full_match(f[27], '-?\d+(\.\d+)?') AND abs(try_cast(f[27] AS DOUBLE)) <= 180
            THEN f[27]::DOUBLE END AS longitude,
       f[28] AS utc_variation,
       CASE WHEN regexp_full_match(f[29], '\d{4}-\d\d-\d\d') THEN try_cast(f[29] AS DATE) END AS start_date,
       CASE WHEN regexp_full_match(f[30], '\d{4}-\d\d-\d\d') THEN try_cast(f[30] AS DATE) END AS thru_date,
       CASE f[31] WHEN '1' THEN true WHEN '0' THEN false END AS is_closed,
       CASE f[32] WHEN '1' THEN true WHEN '0' THEN false END AS is_latest
FROM airport_fields
QUALIFY line_no = max(line_no) OVER (PARTITION BY f[1]::BIGINT)
