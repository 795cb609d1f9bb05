WITH settled AS (
    SELECT if(count(*) > 0, DATE '2026-03-15', DATE '2026-03-15' - 1) AS cutoff
    FROM service_snapshots
    WHERE report_date >= DATE '2026-03-15'
),
summary AS (
    SELECT * FROM service_snapshots
    WHERE wave_id IN (202602160001, 202603020001)
        AND report_date >= (SELECT cutoff FROM settled)
),
detail AS (
    SELECT * FROM summary
    WHERE platce_id NOT IN (
        SELECT id_platce FROM payer_journal
        WHERE stav = 'storno'
            AND wave_id IN (202602160001, 202603020001)
            AND report_date >= (SELECT cutoff FROM settled)
    )
)
SELECT
    wave_id,
    platce_id,
    count(*) AS service_rows,
    coalesce(sum(fee), 0)::DECIMAL(22, 2) AS fee_total
FROM detail
GROUP BY ALL
