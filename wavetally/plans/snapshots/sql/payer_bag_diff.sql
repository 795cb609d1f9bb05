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
)
SELECT
    steps.report_day, platce_id, service_type, service_state, tariff, fee,
    count(*) FILTER (daily.report_day = steps.previous_day) AS old_count,
    count(*) FILTER (daily.report_day = steps.report_day) AS new_count
FROM steps JOIN daily ON daily.report_day IN (steps.report_day, steps.previous_day)
WHERE platce_id IS NOT NULL
GROUP BY ALL
HAVING old_count <> new_count
