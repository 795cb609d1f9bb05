WITH new_rows AS (
    SELECT * REPLACE (if(isnan(speed_mbps), NULL, speed_mbps) AS speed_mbps) FROM detail_new
),
pairs AS (
    SELECT platce_id, o, n
    FROM (FROM detail_old QUALIFY count(*) OVER (PARTITION BY platce_id) = 1) o
    JOIN (FROM new_rows QUALIFY count(*) OVER (PARTITION BY platce_id) = 1) n USING (platce_id)
)
SELECT
    platce_id,
    o.wave_id IS DISTINCT FROM n.wave_id AS wave_id,
    o.cu_ref_no IS DISTINCT FROM n.cu_ref_no AS cu_ref_no,
    o.ca_ref_no IS DISTINCT FROM n.ca_ref_no AS ca_ref_no,
    o.payer_name IS DISTINCT FROM n.payer_name AS payer_name,
    o.service_state IS DISTINCT FROM n.service_state AS service_state,
    o.tariff IS DISTINCT FROM n.tariff AS tariff,
    o.fee IS DISTINCT FROM n.fee AS fee,
    o.speed_mbps IS DISTINCT FROM n.speed_mbps AS speed_mbps,
    o.paperless IS DISTINCT FROM n.paperless AS paperless,
    o.active_from IS DISTINCT FROM n.active_from AS active_from,
    o.discount_code IS NOT NULL OR n.discount_code IS NOT NULL AS discount_code,
    o.note IS DISTINCT FROM n.note AS note,
    o.legacy_code IS NOT NULL AS legacy_code
FROM pairs
