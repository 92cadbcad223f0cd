-- The month of every landed file and the month after it.
-- uses: month_key
SELECT file_path, ym, strftime(strptime(ym, '%Y%m') + INTERVAL 1 MONTH, '%Y%m') AS next_ym
FROM month_key
WHERE starts_with(file_path, 'flights/raw/') AND contains(file_path, 'csv') AND ym IS NOT NULL
