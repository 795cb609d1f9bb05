SELECT folder, file_name, modified_at, octet_length(file_bytes) AS file_size
FROM workbook_files
WHERE regexp_matches(lower(file_name), '\.xlsx?$')
