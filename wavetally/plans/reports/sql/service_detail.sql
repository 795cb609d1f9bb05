WITH settled AS (
    SELECT if(count(*) > 0, DATE '2026-03-16', DATE '2026-03-16' - 1) AS cutoff
    FROM service_snapshots
    WHERE report_date >= DATE '2026-03-16'
),
summary AS (
    SELECT * FROM service_snapshots
    WHERE wave_id IN (202602160001, 202603020001, 202603090001)
        AND report_date >= (SELECT cutoff FROM settled)
)
SELECT * FROM summary
WHERE platce_id NOT IN (
    SELECT id_platce FROM payer_journal
    WHERE stav = 'storno'
        AND wave_id IN (202602160001, 202603020001, 202603090001)
        AND report_date >= (SELECT cutoff FROM settled)
)
