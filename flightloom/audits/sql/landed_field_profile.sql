-- A profile of every field of each landed month.
WITH cells AS (
    SELECT regexp_extract(string_split(file_path, '/')[-1], '^[0-9]*') AS digits,
           nullif(unnest(string_split(line_text, ',')), '') AS value,
           unnest([
               'fl_date', 'unique_carrier', 'airline_id', 'carrier', 'fl_num', 'origin_airport_id',
               'origin_airport_seq_id', 'origin_city_market_id', 'origin', 'dest_airport_id', 'dest_airport_seq_id',
               'dest_city_market_id', 'dest', 'crs_dep_time', 'dep_time', 'dep_delay', 'taxi_out', 'wheels_off',
               'wheels_on', 'taxi_in', 'crs_arr_time', 'arr_time', 'arr_delay', 'cancelled', 'cancellation_code',
               'diverted', 'distance'
           ]) AS field_name
    FROM flight_lines
    WHERE len(string_split(line_text, ',')) = 27 AND NOT starts_with(line_text, 'FL_DATE,')
)
SELECT CASE WHEN length(digits) IN (5, 6) AND try_cast(digits[5:] AS INT) BETWEEN 1 AND 12
            THEN digits[1:4] || lpad(digits[5:], 2, '0') ELSE 'none' END AS ym,
       field_name, count(*) AS row_count, count(*) - count(value) AS empty_count,
       count(DISTINCT value) AS distinct_count, min(value) AS min_text, max(value) AS max_text,
       max(length(value))::INT AS max_length
FROM cells
GROUP BY ALL
