WITH o AS (
    SELECT * FROM (SELECT DISTINCT * FROM service_snapshots WHERE report_date::DATE = '2026-03-06')
    QUALIFY count(*) OVER (PARTITION BY platce_id, service_id) = 1
),
n AS (
    SELECT * FROM (SELECT DISTINCT * FROM service_snapshots WHERE report_date::DATE = '2026-03-13')
    QUALIFY count(*) OVER (PARTITION BY platce_id, service_id) = 1
),
cells AS (
    SELECT * EXCLUDE (cell), cell[1] AS sloupec, cell[2] AS old_value, cell[3] AS new_value
    FROM (
        SELECT platce_id, service_id, o.cu_ref_no, o.ca_ref_no, unnest([
            ['wave_id', o.wave_id::VARCHAR, n.wave_id::VARCHAR],
            ['cu_ref_no', o.cu_ref_no::VARCHAR, n.cu_ref_no::VARCHAR],
            ['ca_ref_no', o.ca_ref_no::VARCHAR, n.ca_ref_no::VARCHAR],
            ['replaces_id', o.replaces_id::VARCHAR, n.replaces_id::VARCHAR],
            ['service_type', o.service_type::VARCHAR, n.service_type::VARCHAR],
            ['service_state', o.service_state::VARCHAR, n.service_state::VARCHAR],
            ['status_reason', o.status_reason::VARCHAR, n.status_reason::VARCHAR],
            ['tariff', o.tariff::VARCHAR, n.tariff::VARCHAR],
            ['fee', o.fee::VARCHAR, n.fee::VARCHAR],
            ['note', o.note::VARCHAR, n.note::VARCHAR]
        ]) AS cell
        FROM o JOIN n USING (platce_id, service_id)
    )
)
SELECT * FROM cells WHERE old_value IS DISTINCT FROM new_value
