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
            ['cu_ref_no', o.cu_ref_no::VARCHAR, n.cu_ref_no::VARCHAR],
            ['ca_ref_no', o.ca_ref_no::VARCHAR, n.ca_ref_no::VARCHAR],
            ['payer_name', o.payer_name::VARCHAR, n.payer_name::VARCHAR],
            ['service_state', o.service_state::VARCHAR, n.service_state::VARCHAR],
            ['tariff', o.tariff::VARCHAR, n.tariff::VARCHAR],
            ['note', o.note::VARCHAR, n.note::VARCHAR],
            ['fee', o.fee::VARCHAR, n.fee::VARCHAR],
            ['speed_mbps', o.speed_mbps::VARCHAR, n.speed_mbps::VARCHAR]
        ]) AS cell
        FROM pairs
    )
),
numbers AS (
    SELECT
        platce_id,
        sloupec,
        try_cast(old_value AS DECIMAL(37, 18)) AS old_number,
        try_cast(new_value AS DECIMAL(37, 18)) AS new_number
    FROM cells
    WHERE sloupec IN ('fee', 'speed_mbps')
)
SELECT platce_id, sloupec, if(abs(old_number - new_number) <= 0.01, 'cosmetic', 'real') AS verdict
FROM numbers
WHERE old_number IS DISTINCT FROM new_number
UNION ALL
SELECT platce_id, sloupec, if(
    trim(regexp_replace(lower(nfc_normalize(concat(old_value))), '[ \t\r\n]+', ' ', 'g'), ' ')
    = trim(regexp_replace(lower(nfc_normalize(concat(new_value))), '[ \t\r\n]+', ' ', 'g'), ' '),
    'cosmetic',
    'real'
)
FROM cells
WHERE sloupec NOT IN ('fee', 'speed_mbps') AND old_value IS DISTINCT FROM new_value
