WITH repeated AS (
    SELECT platce_id FROM detail_old GROUP BY ALL HAVING count(*) > 1
    UNION
    SELECT platce_id FROM detail_new GROUP BY ALL HAVING count(*) > 1
),
o AS (
    SELECT platce_id, wave_id, cu_ref_no, ca_ref_no, payer_name, service_state, tariff, fee
    FROM detail_old ANTI JOIN repeated USING (platce_id)
    WHERE platce_id IS NOT NULL
),
n AS (
    SELECT platce_id, wave_id, cu_ref_no, ca_ref_no, payer_name, service_state, tariff, fee
    FROM detail_new ANTI JOIN repeated USING (platce_id)
    WHERE platce_id IS NOT NULL
)
SELECT
    platce_id,
    CASE
        WHEN o.platce_id IS NULL THEN 'insert'
        WHEN n.platce_id IS NULL THEN 'delete'
        WHEN o IS DISTINCT FROM n THEN 'update'
        ELSE 'keep'
    END AS action,
    n.* EXCLUDE (platce_id)
FROM o FULL JOIN n USING (platce_id)
