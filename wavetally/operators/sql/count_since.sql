SELECT count(*) AS row_count FROM service_snapshots WHERE report_date >= DATE '2026-03-15'
