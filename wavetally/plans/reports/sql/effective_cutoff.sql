WITH settled AS (
    SELECT if(count(*) > 0, DATE '2026-03-16', DATE '2026-03-16' - 1) AS cutoff
    FROM service_snapshots
    WHERE report_date >= DATE '2026-03-16'
)
SELECT DATE '2026-03-16' AS as_of, cutoff FROM settled
