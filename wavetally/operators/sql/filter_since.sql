SELECT * FROM payer_journal WHERE report_date >= DATE '2026-03-15'
