WITH reports AS (
    SELECT DISTINCT *, (wave_id, platce_id, service_state, tariff, fee) AS versioned
    FROM service_snapshots
    WHERE service_id IS NOT NULL AND report_date IS NOT NULL
),
starts AS (
    SELECT * FROM reports
    QUALIFY versioned IS DISTINCT FROM
        lag(versioned) OVER (PARTITION BY service_id ORDER BY report_date, report_id)
)
SELECT
    service_id,
    row_number() OVER history AS version_no,
    wave_id, platce_id, service_state, tariff, fee,
    report_date AS valid_from,
    lead(report_date) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY service_id ORDER BY report_date, report_id)
