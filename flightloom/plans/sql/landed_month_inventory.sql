-- Every month from the first landed to the next one due.
-- uses: next_month, latest_landed_month
SELECT calendar.ym,
       CASE WHEN calendar.ym = calendar.next_ym THEN 'next'
            WHEN count(file_path) > 0 THEN 'landed' ELSE 'missing' END AS status,
       count(file_path) AS file_count,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       max(modified_at) AS last_modified
FROM (
    SELECT next_ym,
           strftime(unnest(generate_series(strptime(first_ym, '%Y%m'), strptime(next_ym, '%Y%m'), INTERVAL 1 MONTH)),
                    '%Y%m') AS ym
    FROM latest_landed_month
) calendar
LEFT JOIN (next_month JOIN landed_files USING (file_path)) ON next_month.ym = calendar.ym
GROUP BY calendar.ym, calendar.next_ym
