WITH latest AS (
    SELECT
        *,
        min(report_date) FILTER (service_state = 'DEACTIVATED')
            OVER (PARTITION BY service_id) AS first_deactivated
    FROM service_snapshots
    WHERE service_id IS NOT NULL AND report_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY service_id ORDER BY report_date DESC, report_id DESC
    ) = 1
)
SELECT
    service_id, wave_id, platce_id, service_type, status_reason, first_deactivated,
    report_date AS last_seen,
    EXISTS (FROM payer_journal WHERE id_platce = platce_id) AS in_journal
FROM latest
WHERE service_state = 'DEACTIVATED'
    AND platce_id IS NOT NULL
    AND NOT EXISTS (FROM payer_journal WHERE id_platce = platce_id AND stav = 'storno')
