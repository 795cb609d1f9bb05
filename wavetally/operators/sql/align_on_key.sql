WITH new_rows AS (
    SELECT * REPLACE (if(isnan(speed_mbps), NULL, speed_mbps) AS speed_mbps) FROM detail_new
),
pairs AS (
    SELECT platce_id, o, n
    FROM (FROM detail_old QUALIFY count(*) OVER (PARTITION BY platce_id) = 1) o
    JOIN (FROM new_rows QUALIFY count(*) OVER (PARTITION BY platce_id) = 1) n USING (platce_id)
)
SELECT platce_id, o.tariff AS old_tariff, n.tariff AS new_tariff, o.fee AS old_fee, n.fee AS new_fee
FROM pairs
