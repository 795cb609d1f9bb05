SELECT id_platce, cu_ref_no, ca_ref_no, min(report_date) AS start_storno_date
FROM payer_journal
WHERE stav = 'storno' AND wave_id IN (202602160001, 202603020001)
GROUP BY ALL
ORDER BY start_storno_date, id_platce, cu_ref_no, ca_ref_no
