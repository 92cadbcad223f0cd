-- The landed lines without headers.
SELECT * FROM flight_lines WHERE string_split(line_text, ',')[1] <> 'FL_DATE'
