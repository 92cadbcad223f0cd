-- Whether anything follows the header of each landed file that has one.
-- uses: validate_landed_files
SELECT file_path, status = 'ok' AS has_content FROM validate_landed_files WHERE status <> 'unexpected_format'
