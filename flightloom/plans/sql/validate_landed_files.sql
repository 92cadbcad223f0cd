-- Whether each landed file has the header and any content.
SELECT file_path,
       CASE WHEN string_split(regexp_replace(first_line, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ',')
                 IS DISTINCT FROM [
                'FL_DATE', 'UNIQUE_CARRIER', 'AIRLINE_ID', 'CARRIER', 'FL_NUM', 'ORIGIN_AIRPORT_ID',
                'ORIGIN_AIRPORT_SEQ_ID', 'ORIGIN_CITY_MARKET_ID', 'ORIGIN', 'DEST_AIRPORT_ID', 'DEST_AIRPORT_SEQ_ID',
                'DEST_CITY_MARKET_ID', 'DEST', 'CRS_DEP_TIME', 'DEP_TIME', 'DEP_DELAY', 'TAXI_OUT', 'WHEELS_OFF',
                'WHEELS_ON', 'TAXI_IN', 'CRS_ARR_TIME', 'ARR_TIME', 'ARR_DELAY', 'CANCELLED', 'CANCELLATION_CODE',
                'DIVERTED', 'DISTANCE']
            THEN 'unexpected_format'
            WHEN line_count = 1 THEN 'data_unavailable' ELSE 'ok' END AS status,
       line_count, flight_rows
FROM (
    SELECT file_path, arg_min(line_text, line_no) AS first_line, count(line_no) AS line_count,
           count(*) FILTER (len(string_split(line_text, ',')) = 27 AND NOT starts_with(line_text, 'FL_DATE,'))
               AS flight_rows
    FROM landed_files LEFT JOIN flight_lines USING (file_path)
    WHERE file_path LIKE 'flights/raw/%.csv'
    GROUP BY file_path
)
