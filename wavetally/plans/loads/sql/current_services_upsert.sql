SELECT
    service_id, report_id, report_date, wave_id, platce_id, cu_ref_no, ca_ref_no, service_type,
    service_state, status_reason, tariff, fee,
    min(report_date) OVER (PARTITION BY service_id) AS first_seen
FROM service_snapshots
WHERE service_id IS NOT NULL AND report_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY service_id ORDER BY report_date DESC, report_id DESC) = 1
