WITH settled AS (
    SELECT if(count(*) > 0, DATE '2026-03-15', DATE '2026-03-15' - 1) AS cutoff
    FROM service_snapshots
    WHERE report_date >= DATE '2026-03-15'
),
payers AS (
    SELECT wave_id, platce_id, count(*) AS service_rows
    FROM service_snapshots
    WHERE report_date >= (SELECT cutoff FROM settled)
    GROUP BY ALL
),
cancellations AS (
    SELECT * FROM payer_journal
    WHERE stav = 'storno' AND report_date >= (SELECT cutoff FROM settled)
),
judged AS (
    SELECT p.*, (
        SELECT min(report_date) FROM cancellations c
        WHERE c.wave_id = p.wave_id AND c.id_platce = p.platce_id
    ) AS cancelled_at
    FROM payers p
)
SELECT
    wave_id,
    platce_id,
    CASE
        WHEN cancelled_at IS NOT NULL THEN 'cancelled'
        WHEN platce_id IS NULL AND wave_id IN (SELECT wave_id FROM cancellations) THEN 'null_payer'
        WHEN wave_id IN (SELECT wave_id FROM cancellations WHERE id_platce IS NULL) THEN 'blocked'
    END AS reason,
    service_rows,
    cancelled_at
FROM judged
WHERE reason IS NOT NULL
