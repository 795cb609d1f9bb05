WITH new_rows AS (
    SELECT * REPLACE (if(isnan(speed_mbps), NULL, speed_mbps) AS speed_mbps) FROM detail_new
),
pairs AS (
    SELECT platce_id, o, n
    FROM (FROM detail_old QUALIFY count(*) OVER (PARTITION BY platce_id) = 1) o
    JOIN (FROM new_rows QUALIFY count(*) OVER (PARTITION BY platce_id) = 1) n USING (platce_id)
),
cells AS (
    SELECT * EXCLUDE (cell), cell[1] AS sloupec, cell[2] AS old_value, cell[3] AS new_value
    FROM (
        SELECT *, unnest([
            ['wave_id', o.wave_id::VARCHAR, n.wave_id::VARCHAR],
            ['cu_ref_no', o.cu_ref_no::VARCHAR, n.cu_ref_no::VARCHAR],
            ['ca_ref_no', o.ca_ref_no::VARCHAR, n.ca_ref_no::VARCHAR],
            ['payer_name', o.payer_name::VARCHAR, n.payer_name::VARCHAR],
            ['service_state', o.service_state::VARCHAR, n.service_state::VARCHAR],
            ['tariff', o.tariff::VARCHAR, n.tariff::VARCHAR],
            ['fee', o.fee::VARCHAR, n.fee::VARCHAR],
            ['speed_mbps', o.speed_mbps::VARCHAR, n.speed_mbps::VARCHAR],
            ['paperless', o.paperless::VARCHAR, n.paperless::VARCHAR],
            ['active_from', o.active_from::VARCHAR, n.active_from::VARCHAR],
            ['discount_code', o.discount_code::VARCHAR, n.discount_code::VARCHAR],
            ['note', o.note::VARCHAR, n.note::VARCHAR],
            ['legacy_code', o.legacy_code::VARCHAR, NULL]
        ]) AS cell
        FROM pairs
    )
)
SELECT platce_id, sloupec, old_value, new_value FROM cells
