WITH daily AS (
    SELECT *, report_date::DATE AS report_day
    FROM service_snapshots
    WHERE service_id IS NOT NULL AND report_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY service_id, report_day ORDER BY report_date DESC, report_id DESC
    ) = 1
)
SELECT
    CASE grouping(wave_id, service_type, service_state)
        WHEN 7 THEN 'day' WHEN 3 THEN 'wave' WHEN 1 THEN 'type' ELSE 'state'
    END AS level,
    report_day, wave_id, service_type, service_state,
    count(*) AS services,
    count(DISTINCT platce_id) AS payers,
    coalesce(sum(fee), 0)::DECIMAL(22, 2) AS fee_total
FROM daily
GROUP BY report_day, ROLLUP (wave_id, service_type, service_state)
