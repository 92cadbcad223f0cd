-- The stem of every listed file and the month that it is named for.
SELECT file_path, stem,
       CASE WHEN length(digits) IN (5, 6) AND try_cast(digits[5:] AS INT) BETWEEN 1 AND 12
            THEN digits[1:4] || lpad(digits[5:], 2, '0') END AS ym
FROM (
    SELECT file_path, split_part(string_split(file_path, '/')[-1], '.', 1) AS stem,
           regexp_extract(stem, '^[0-9]*') AS digits
    FROM landed_files
)
