-- Whether each landed file starts with the header.
-- uses: validate_landed_files
SELECT file_path, status <> 'unexpected_format' AS has_header FROM validate_landed_files
