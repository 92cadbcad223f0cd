-- Reported against landed flights, per month and carrier.
-- uses: current_flights, dedupe_landed_flights, load_typed_flights
SELECT strftime(fl_date, '%Y%m') AS ym, unique_carrier,
       count(*) FILTER (line_no IS NULL) AS source_only,
       count(*) FILTER (report_id IS NULL) AS landed_only,
       count(report_id + line_no) AS in_both,
       count(report_id + line_no) FILTER (arr_delay IS DISTINCT FROM landed_delay) AS delay_differs
FROM (SELECT * EXCLUDE (ym) FROM current_flights)
FULL JOIN (
    SELECT kept.*, typed.arr_delay AS landed_delay
    FROM dedupe_landed_flights kept JOIN load_typed_flights typed USING (file_path, line_no)
) USING (fl_date, unique_carrier, fl_num, origin)
GROUP BY ALL
