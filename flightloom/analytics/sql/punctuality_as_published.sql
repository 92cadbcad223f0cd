-- Monthly figures at every scheduled run, worked out anew from all reports known by then.
WITH runs AS (
    SELECT timezone('America/New_York', day) AS run_at,
           timezone('America/New_York', day - INTERVAL 1 MONTH) AS run_before
    FROM range(TIMESTAMP '2000-01-08 17:30:00', TIMESTAMP '2050-01-01', INTERVAL 1 MONTH) days(day)
), reports AS (
    SELECT *, strftime(fl_date, '%Y%m') AS ym FROM ontime_reports
), editions AS (
    SELECT DISTINCT run_at, run_before, ym, unique_carrier
    FROM reports JOIN runs ON run_before < reported_at AND reported_at <= run_at
), known AS (
    SELECT run_at, ym, unique_carrier,
           arg_max([arr_delay], (reported_at, report_id)) AS now,
           arg_max([arr_delay], (reported_at, report_id)) FILTER (reported_at <= run_before) AS earlier
    FROM editions JOIN reports USING (ym, unique_carrier)
    WHERE reported_at <= run_at
    GROUP BY run_at, ym, unique_carrier, fl_date, fl_num, origin
)
SELECT run_at, ym, unique_carrier, count(*) AS flights, count(now[1]) AS arrivals,
       avg((now[1] < 15)::INT) AS on_time_share, avg(now[1]) AS mean_arr_delay,
       count(*) FILTER (earlier IS NULL) AS added_flights,
       count(*) FILTER (earlier IS NOT NULL AND earlier[1] IS DISTINCT FROM now[1]) AS restated_flights
FROM known
GROUP BY ALL
