WITH new_rows AS (
    SELECT * REPLACE (if(isnan(speed_mbps), NULL, speed_mbps) AS speed_mbps) FROM detail_new
),
one_sided AS (
    SELECT a.*, 'detail_old' AS zdroj
    FROM detail_old a ANTI JOIN detail_new b ON a.platce_id IS NOT DISTINCT FROM b.platce_id
    UNION ALL BY NAME
    SELECT a.*, 'detail_new' AS zdroj
    FROM new_rows a ANTI JOIN detail_old b ON a.platce_id IS NOT DISTINCT FROM b.platce_id
)
SELECT
    platce_id, wave_id, cu_ref_no, ca_ref_no, payer_name, service_state, tariff, fee, speed_mbps,
    paperless, active_from, discount_code, note, legacy_code, zdroj, sales_channel
FROM one_sided
