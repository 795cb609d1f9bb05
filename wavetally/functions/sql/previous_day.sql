SELECT report_id, report_date::DATE - 1 AS fallback_day FROM service_snapshots
