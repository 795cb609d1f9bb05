WITH daily AS (
    SELECT *, report_date::DATE AS report_day
    FROM service_snapshots
    WHERE service_id IS NOT NULL AND report_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY service_id, report_day ORDER BY report_date DESC, report_id DESC
    ) = 1
),
steps AS (
    SELECT report_day, lag(report_day) OVER (ORDER BY report_day) AS previous_day
    FROM (SELECT DISTINCT report_day FROM daily)
    QUALIFY previous_day IS NOT NULL
),
members AS (
    SELECT
        wave_id, steps.report_day, service_id,
        sum(coalesce(fee, 0)) FILTER (daily.report_day = steps.previous_day) AS old_fee,
        sum(coalesce(fee, 0)) FILTER (daily.report_day = steps.report_day) AS new_fee
    FROM steps JOIN daily ON daily.report_day IN (steps.report_day, steps.previous_day)
    GROUP BY ALL
)
SELECT
    wave_id,
    report_day,
    coalesce(sum(old_fee), 0)::DECIMAL(22, 2) AS opening,
    coalesce(sum(new_fee) FILTER (old_fee IS NULL), 0)::DECIMAL(22, 2) AS added,
    coalesce(sum(old_fee) FILTER (new_fee IS NULL), 0)::DECIMAL(22, 2) AS removed,
    coalesce(sum(new_fee - old_fee), 0)::DECIMAL(22, 2) AS repriced,
    coalesce(sum(new_fee), 0)::DECIMAL(22, 2) AS closing
FROM members
GROUP BY ALL
