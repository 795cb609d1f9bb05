WITH new_rows AS (
    SELECT * REPLACE (if(isnan(speed_mbps), NULL, speed_mbps) AS speed_mbps) FROM detail_new
),
sides AS (
    SELECT platce_id, 'old' AS side, count(*) AS row_count, count(DISTINCT kept) AS variants
    FROM (SELECT * EXCLUDE (report_id, report_date, zavaznost, pocet_dalsich) FROM detail_old) kept
    GROUP BY platce_id
    UNION ALL
    SELECT platce_id, 'new', count(*), count(DISTINCT kept)
    FROM (
        SELECT * EXCLUDE (report_id, report_date, zavaznost, pocet_dalsich, typy_dalsich)
        FROM new_rows
    ) kept
    GROUP BY platce_id
)
SELECT
    platce_id,
    coalesce(max(row_count) FILTER (side = 'old'), 0) AS old_rows,
    coalesce(max(row_count) FILTER (side = 'new'), 0) AS new_rows,
    coalesce(max(variants) FILTER (side = 'old'), 0) AS old_variants,
    coalesce(max(variants) FILTER (side = 'new'), 0) AS new_variants,
    platce_id IS NOT NULL AND count(*) = 2 AS blocks_diff
FROM sides
GROUP BY platce_id
HAVING platce_id IS NULL OR max(row_count) > 1
