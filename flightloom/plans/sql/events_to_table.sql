-- The event table that event generation leaves.
-- uses: typed_event_rows
SELECT * FROM typed_event_rows
