WITH daily AS (
    SELECT *, report_date::DATE AS report_day
    FROM service_snapshots
    WHERE service_id IS NOT NULL AND report_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY service_id, report_day ORDER BY report_date DESC, report_id DESC
    ) = 1
),
returns AS (
    SELECT *, lead(report_day) OVER (PARTITION BY service_id ORDER BY report_day) AS back_on
    FROM daily
),
gaps AS (
    SELECT
        service_id,
        report_day AS last_seen,
        back_on,
        (
            SELECT count(DISTINCT report_day) FROM daily
            WHERE report_day > r.report_day AND report_day < r.back_on
        ) AS missed_days,
        wave_id,
        platce_id
    FROM returns r
)
SELECT * FROM gaps WHERE missed_days > 0
