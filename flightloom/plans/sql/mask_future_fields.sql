-- Every event with the fields that are blank in departures.
-- uses: line_events
SELECT file_path, line_no, event, taxi_out, wheels_off, wheels_on, taxi_in, arr_time, arr_delay, diverted
FROM line_events
