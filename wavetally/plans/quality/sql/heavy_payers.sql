SELECT
    wave_id,
    platce_id,
    (sum(count(*)) OVER (PARTITION BY wave_id))::BIGINT AS wave_rows,
    count(*) AS payer_rows
FROM service_snapshots
WHERE wave_id IS NOT NULL AND platce_id IS NOT NULL
GROUP BY wave_id, platce_id
QUALIFY payer_rows * 100 >= wave_rows
