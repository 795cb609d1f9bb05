SELECT
    id_platce, wave_id, stav, report_date,
    count(*) FILTER (stav = 'storno') OVER (PARTITION BY id_platce) > 0 AS ever_cancelled
FROM payer_journal
WHERE id_platce IS NOT NULL AND report_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_platce ORDER BY report_date DESC, report_id DESC) = 1
