-- Every usable line as a flight with UTC times and both airports.
-- uses: enrich_airports, roll_overnight
SELECT flight.* REPLACE (
    times.crs_dep_time AS crs_dep_time,
    times.dep_time AS dep_time,
    times.wheels_off AS wheels_off,
    times.wheels_on AS wheels_on,
    times.crs_arr_time AS crs_arr_time,
    times.arr_time AS arr_time
)
FROM enrich_airports flight JOIN roll_overnight times USING (file_path, line_no)
