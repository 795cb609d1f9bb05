SELECT DISTINCT report_id, report_date, wave_id, platce_id, service_id, fee
FROM service_snapshots s
WHERE service_state = 'ACTIVE' AND EXISTS (
    FROM payer_journal j
    WHERE j.stav = 'storno'
        AND j.id_platce = s.platce_id
        AND j.report_date BETWEEN s.report_date - INTERVAL 48 HOUR AND s.report_date
)
