-- The event table, written on its own.
-- uses: typed_event_rows
SELECT * FROM typed_event_rows
