SELECT wave_id, platce_id, count(*) AS service_rows
FROM service_snapshots
WHERE wave_id IN (202603090001, 202603020002) AND report_date >= '2026-03-09' AND platce_id IN (
    SELECT id_platce FROM payer_journal
    WHERE wave_id IN (202603090001, 202603020002)
        AND report_date >= DATE '2026-03-09'
        AND stav = 'chyba'
)
GROUP BY ALL
