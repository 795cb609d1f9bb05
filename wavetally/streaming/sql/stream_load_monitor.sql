SELECT
    wave_id,
    date_trunc('hour', loaded_at) AS hour_start,
    count(*) AS row_count,
    count(DISTINCT report_id) AS distinct_rows,
    count(DISTINCT report_id) FILTER (loaded_at > report_date + INTERVAL 24 HOUR) AS late_rows,
    count(DISTINCT report_id) FILTER (platce_id IS NULL OR service_id IS NULL) AS keyless_rows
FROM service_snapshots
GROUP BY wave_id, hour_start
