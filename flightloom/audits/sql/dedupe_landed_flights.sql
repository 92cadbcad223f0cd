-- Each flight's last landed line, with its copies and variants.
-- uses: dated_flight_rows
SELECT fl_date::DATE AS fl_date, coalesce(unique_carrier, '') AS unique_carrier, coalesce(fl_num, '') AS fl_num,
       coalesce(origin, '') AS origin, file_path, line_no, line_text,
       count(*) OVER flight AS copies, count(DISTINCT line_text) OVER flight AS variants
FROM dated_flight_rows JOIN flight_lines USING (file_path, line_no)
WINDOW flight AS (PARTITION BY fl_date, unique_carrier, fl_num, origin)
QUALIFY row_number() OVER (flight ORDER BY file_path DESC, line_no DESC) = 1
