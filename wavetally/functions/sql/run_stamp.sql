SELECT report_id, strftime(loaded_at, '%Y%m%d_%H%M%S') AS run_stamp FROM service_snapshots
