WITH files AS (
    SELECT *, regexp_matches(lower(file_name), '\.xlsx?$') AS is_workbook FROM workbook_files
)
SELECT
    folder,
    count(*) FILTER (is_workbook) AS workbooks,
    coalesce(sum(octet_length(file_bytes)) FILTER (is_workbook), 0)::BIGINT AS workbook_bytes,
    count(*) FILTER (NOT is_workbook) AS other_files,
    workbooks = 2 AS comparable,
    if(comparable, min(file_name) FILTER (is_workbook), NULL) AS old_file,
    if(comparable, max(file_name) FILTER (is_workbook), NULL) AS new_file
FROM files
GROUP BY folder
