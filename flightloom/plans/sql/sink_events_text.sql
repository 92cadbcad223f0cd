-- The lines of the events.
-- uses: typed_event_rows
SELECT event_data AS line_text FROM typed_event_rows
