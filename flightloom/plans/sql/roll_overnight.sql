-- The six instants of every usable line, with those before the departure moved on a day.
-- uses: local_clock_to_utc
SELECT * REPLACE (
    if(wheels_off < dep_time, wheels_off + to_hours(24), wheels_off) AS wheels_off,
    if(wheels_on < dep_time, wheels_on + to_hours(24), wheels_on) AS wheels_on,
    if(crs_arr_time < dep_time, crs_arr_time + to_hours(24), crs_arr_time) AS crs_arr_time,
    if(arr_time < dep_time, arr_time + to_hours(24), arr_time) AS arr_time
)
FROM local_clock_to_utc
