WITH daily AS (
    SELECT *, report_date::DATE AS report_day
    FROM service_snapshots
    WHERE service_id IS NOT NULL AND report_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY service_id, report_day ORDER BY report_date DESC, report_id DESC
    ) = 1
),
payers AS (
    SELECT
        wave_id, report_day, platce_id,
        max(zavaznost) AS top_severity,
        count(*) AS flagged_services,
        coalesce(sum(fee), 0)::DECIMAL(22, 2) AS fee_total
    FROM daily
    WHERE zavaznost > 0 AND wave_id IS NOT NULL AND platce_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    wave_id,
    report_day,
    row_number() OVER (
        PARTITION BY wave_id, report_day
        ORDER BY top_severity DESC, flagged_services DESC, fee_total DESC, platce_id
    ) AS place,
    platce_id, top_severity, flagged_services, fee_total
FROM payers
QUALIFY place <= 20
