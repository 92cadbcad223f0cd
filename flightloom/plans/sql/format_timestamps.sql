-- Every event's time as text and as an instant.
-- uses: line_events
SELECT file_path, line_no, event,
       strftime(timezone('UTC', notify_time), '%Y-%m-%d %H:%M:%S') AS notify_text, notify_time
FROM line_events
