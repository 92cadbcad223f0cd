-- The lines of both text outputs of event generation.
-- uses: sink_flights_text, sink_events_text
SELECT 'all_flights' AS folder, line_text FROM sink_flights_text
UNION ALL
SELECT 'all_events', line_text FROM sink_events_text
