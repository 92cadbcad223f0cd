-- Arrival delay quantiles per carrier, by month and over all time.
SELECT unique_carrier, ym, count(*) AS report_count,
       quantile_disc(arr_delay, 0.5) AS p50, quantile_disc(arr_delay, 0.9) AS p90, quantile_disc(arr_delay, 0.99) AS p99
FROM (SELECT *, unnest([strftime(fl_date, '%Y%m'), 'ALL']) AS ym FROM ontime_reports WHERE arr_delay IS NOT NULL)
GROUP BY ALL
