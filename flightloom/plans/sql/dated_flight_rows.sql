-- The landed flight rows that start with a real date.
-- uses: parse_flight_lines
SELECT * FROM parse_flight_lines
WHERE regexp_full_match(fl_date, '\d{4}-\d\d-\d\d') AND try_cast(fl_date AS DATE) >= DATE '0001-01-01'
