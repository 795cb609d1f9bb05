WITH planned AS (
    SELECT platce_id, min(wave_id) AS planned_wave FROM detail_new GROUP BY platce_id
),
tracked AS (
    SELECT id_platce AS platce_id, wave_id AS final_wave, stav
    FROM payer_journal
    WHERE report_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_platce ORDER BY report_date DESC, report_id DESC) = 1
),
served AS (
    SELECT platce_id, max(report_date) AS last_service
    FROM service_snapshots
    WHERE report_date IS NOT NULL
    GROUP BY platce_id
)
SELECT
    platce_id, planned_wave, final_wave, stav, last_service,
    CASE
        WHEN planned.platce_id IS NULL THEN 'unplanned'
        WHEN tracked.platce_id IS NULL AND served.platce_id IS NULL THEN 'lost'
        WHEN tracked.platce_id IS NULL THEN 'untracked'
        WHEN stav = 'hotovo' THEN 'done'
        WHEN stav = 'storno' THEN 'cancelled'
        ELSE 'unfinished'
    END AS outcome
FROM planned FULL JOIN tracked USING (platce_id) FULL JOIN served USING (platce_id)
WHERE platce_id IS NOT NULL
