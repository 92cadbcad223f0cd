-- The landed lines with exactly 27 fields.
SELECT * FROM flight_lines WHERE len(string_split(line_text, ',')) = 27
