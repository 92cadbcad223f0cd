-- Every version of each flight's report with its validity period.
SELECT report_id, fl_date, unique_carrier, fl_num, origin,
       (row_number() OVER flight)::INT AS version_no,
       reported_at AS valid_from, lead(reported_at) OVER flight AS valid_to, valid_to IS NULL AS is_current,
       arr_delay, arr_delay - lag(arr_delay) OVER flight AS arr_delay_change
FROM (SELECT DISTINCT * FROM ontime_reports)
WINDOW flight AS (PARTITION BY fl_date, unique_carrier, fl_num, origin ORDER BY reported_at, report_id)
