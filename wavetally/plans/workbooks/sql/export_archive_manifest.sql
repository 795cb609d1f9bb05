SELECT
    folder, file_name, modified_at,
    octet_length(file_bytes) AS size_bytes,
    sha256(file_bytes) AS checksum,
    count(*) OVER (PARTITION BY file_bytes) AS copies,
    first(folder) OVER arrivals AS first_folder,
    first(file_name) OVER arrivals AS first_file
FROM workbook_files
WINDOW arrivals AS (PARTITION BY file_bytes ORDER BY modified_at, folder, file_name)
