SELECT report_id, strftime(report_date, '%d-%m-%Y') AS day_text FROM payer_journal
