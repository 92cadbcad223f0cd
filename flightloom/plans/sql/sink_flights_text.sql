-- The lines of the corrected flights.
-- uses: serialize_rows
SELECT line_text FROM serialize_rows
