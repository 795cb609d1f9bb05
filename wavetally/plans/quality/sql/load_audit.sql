WITH dated AS (
    SELECT *, report_date::DATE AS report_day
    FROM service_snapshots
    WHERE wave_id IS NOT NULL AND report_date IS NOT NULL
),
days AS (
    SELECT
        wave_id,
        unnest(generate_series(min(report_day), max(report_day), INTERVAL 1 DAY))::DATE
            AS report_day
    FROM dated
    GROUP BY wave_id
),
volumes AS (
    SELECT
        wave_id,
        report_day,
        count(report_id) AS row_count,
        count(DISTINCT report_id) AS distinct_rows,
        count(DISTINCT service_id) AS services
    FROM days LEFT JOIN dated USING (wave_id, report_day)
    GROUP BY ALL
)
SELECT
    *,
    median(row_count) OVER (
        PARTITION BY wave_id ORDER BY report_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS baseline,
    CASE
        WHEN row_count = 0 THEN 'missing'
        WHEN baseline IS NULL THEN 'first'
        WHEN row_count < 0.75 * baseline THEN 'low'
        WHEN row_count > 1.25 * baseline THEN 'high'
        ELSE 'normal'
    END AS status
FROM volumes
