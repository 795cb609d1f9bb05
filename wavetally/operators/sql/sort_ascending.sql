SELECT * FROM payer_journal ORDER BY report_date NULLS LAST, report_id
