-- Each flight's latest report, with the month flown.
SELECT *, strftime(fl_date, '%Y%m') AS ym
FROM ontime_reports
QUALIFY row_number() OVER (
    PARTITION BY fl_date, unique_carrier, fl_num, origin ORDER BY reported_at DESC, report_id DESC
) = 1
