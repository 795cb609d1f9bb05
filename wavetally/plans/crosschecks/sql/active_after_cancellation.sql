WITH cancelled AS (
    SELECT id_platce AS platce_id, min(report_date) AS cancelled_at
    FROM payer_journal
    WHERE stav = 'storno'
    GROUP BY id_platce
)
SELECT
    platce_id,
    service_id,
    cancelled_at,
    count(DISTINCT report_date::DATE) AS active_days,
    max(report_date) AS last_active,
    last(service_type ORDER BY report_date, report_id) AS service_type,
    last(fee ORDER BY report_date, report_id) AS fee
FROM service_snapshots JOIN cancelled USING (platce_id)
WHERE service_id IS NOT NULL AND service_state = 'ACTIVE' AND report_date::DATE > cancelled_at::DATE
GROUP BY platce_id, service_id, cancelled_at
