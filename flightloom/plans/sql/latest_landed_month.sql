-- The first and latest landed months and the one due next.
-- uses: next_month
SELECT min(ym) AS first_ym, max(ym) AS latest_ym, max(next_ym) AS next_ym FROM next_month
