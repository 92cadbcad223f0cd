-- The dated flight rows with types, and the month flown.
-- uses: dated_flight_rows
SELECT file_path, line_no, strftime(fl_date::DATE, '%Y%m') AS ym, * EXCLUDE (file_path, line_no) REPLACE (
    fl_date::DATE AS fl_date,
    CASE WHEN regexp_full_match(origin_airport_seq_id, '\d{1,18}') THEN origin_airport_seq_id::BIGINT END
        AS origin_airport_seq_id,
    CASE WHEN regexp_full_match(dest_airport_seq_id, '\d{1,18}') THEN dest_airport_seq_id::BIGINT END
        AS dest_airport_seq_id,
    CASE WHEN regexp_full_match(dep_delay, '-?\d+(\.\d+)?') THEN dep_delay::DOUBLE END AS dep_delay,
    CASE WHEN regexp_full_match(taxi_out, '-?\d+(\.\d+)?') THEN taxi_out::DOUBLE END AS taxi_out,
    CASE WHEN regexp_full_match(taxi_in, '-?\d+(\.\d+)?') THEN taxi_in::DOUBLE END AS taxi_in,
    CASE WHEN regexp_full_match(arr_delay, '-?\d+(\.\d+)?') THEN arr_delay::DOUBLE END AS arr_delay,
    CASE WHEN regexp_full_match(distance, '-?\d+(\.\d+)?') THEN distance::DOUBLE END AS distance
)
FROM dated_flight_rows
