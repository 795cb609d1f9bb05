SELECT * FROM service_snapshots
