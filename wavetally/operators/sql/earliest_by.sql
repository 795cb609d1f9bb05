SELECT id_platce, cu_ref_no, ca_ref_no, min(report_date) AS first_reported
FROM payer_journal
GROUP BY ALL
