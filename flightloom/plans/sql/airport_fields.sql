-- The unquoted fields of each line that describes an airport version, null where empty.
SELECT line_no, f
FROM (
    SELECT line_no,
           [nullif(replace(regexp_replace(field, '^"(.*?)"?$', '\1'), '""', '"'), '')
            FOR field IN regexp_extract_all(',' || line_text, ',((?:"[^"]*"?|[^,"])*)', 1)] AS f
    FROM airport_lines
)
WHERE len(f) >= 27 AND regexp_full_match(f[1], '\d{1,18}')
