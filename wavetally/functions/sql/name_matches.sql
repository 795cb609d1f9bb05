SELECT
    folder,
    file_name,
    regexp_matches(lower(file_name), '\.xlsx?$') AS is_workbook,
    contains(file_name, '~$') AS is_lock_file
FROM workbook_files
