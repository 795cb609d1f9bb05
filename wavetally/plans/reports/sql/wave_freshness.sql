WITH settled AS (
    SELECT if(count(*) > 0, DATE '2026-03-15', DATE '2026-03-15' - 1) AS cutoff
    FROM service_snapshots
    WHERE report_date >= DATE '2026-03-15'
),
reported AS (
    SELECT
        wave_id,
        max(report_date) AS last_report,
        count(*) FILTER (report_date >= (SELECT cutoff FROM settled)) AS current_rows
    FROM service_snapshots
    WHERE wave_id IS NOT NULL
    GROUP BY wave_id
)
SELECT
    coalesce(wave_id, id) AS wave_id,
    id IS NOT NULL AS in_catalog,
    description,
    (SELECT cutoff FROM settled) AS cutoff,
    last_report,
    coalesce(current_rows, 0) AS current_rows,
    CASE
        WHEN last_report IS NULL THEN 'empty'
        WHEN last_report >= DATE '2026-03-15' THEN 'fresh'
        WHEN last_report >= (SELECT cutoff FROM settled) THEN 'fallback'
        ELSE 'stale'
    END AS status
FROM reported FULL JOIN migration_waves ON wave_id = id
