WITH judged AS (
    SELECT *, CASE
        WHEN row_number() OVER (PARTITION BY report_id) > 1 THEN 'repeat'
        WHEN report_date IS NULL THEN 'no_date'
        WHEN wave_id IS NULL THEN 'no_wave'
        WHEN wave_id NOT IN (SELECT id FROM migration_waves) THEN 'unknown_wave'
        WHEN platce_id IS NULL THEN 'no_payer'
        ELSE 'stored'
    END AS outcome
    FROM service_snapshots
)
SELECT
    report_date::DATE AS report_day,
    outcome,
    count(*) AS row_count,
    coalesce(sum(fee), 0)::DECIMAL(22, 2) AS fee_total
FROM judged
GROUP BY ALL
