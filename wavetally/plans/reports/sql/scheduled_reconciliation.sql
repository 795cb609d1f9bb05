WITH days AS (
    SELECT held_at, held_at::DATE AS run_day
    FROM generate_series(
        TIMESTAMP '2026-02-16 08:00:00', TIMESTAMP '2026-03-16 08:00:00', INTERVAL 1 DAY
    ) AS mornings(held_at)
),
runs AS (
    SELECT *, run_day - (NOT EXISTS (
        FROM service_snapshots WHERE loaded_at < held_at AND report_date >= run_day
    ))::INTEGER AS cutoff
    FROM days
),
summary AS (
    SELECT run_day, platce_id
    FROM runs JOIN service_snapshots ON loaded_at < held_at AND report_date >= cutoff
    WHERE wave_id IN (202602160001, 202603020001)
),
cancellations AS (
    SELECT run_day, id_platce
    FROM runs JOIN payer_journal ON loaded_at < held_at AND report_date >= cutoff
    WHERE wave_id IN (202602160001, 202603020001) AND stav = 'storno'
),
detail AS (
    SELECT * FROM summary s
    WHERE platce_id NOT IN (SELECT id_platce FROM cancellations c WHERE c.run_day = s.run_day)
),
arrived AS (
    SELECT a.run_day FROM detail a
    ANTI JOIN detail b ON b.run_day = a.run_day - 1 AND a.platce_id IS NOT DISTINCT FROM b.platce_id
),
gone AS (
    SELECT a.run_day + 1 AS run_day FROM detail a
    ANTI JOIN detail b ON b.run_day = a.run_day + 1 AND a.platce_id IS NOT DISTINCT FROM b.platce_id
)
SELECT
    run_day,
    cutoff,
    (SELECT count(*) FROM summary WHERE run_day = runs.run_day) AS summary_rows,
    (SELECT count(*) FROM detail WHERE run_day = runs.run_day) AS detail_rows,
    CASE WHEN run_day > DATE '2026-02-16'
        THEN (SELECT count(*) FROM arrived WHERE run_day = runs.run_day) END AS new_rows,
    CASE WHEN run_day > DATE '2026-02-16'
        THEN (SELECT count(*) FROM gone WHERE run_day = runs.run_day) END AS missing_rows
FROM runs
