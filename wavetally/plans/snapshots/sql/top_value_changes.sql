WITH daily AS (
    SELECT *, report_date::DATE AS report_day
    FROM service_snapshots
    WHERE service_id IS NOT NULL AND report_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY service_id, report_day ORDER BY report_date DESC, report_id DESC
    ) = 1
),
pairs AS (
    SELECT
        report_day, daily AS n, lag(daily) OVER (PARTITION BY service_id ORDER BY report_day) AS o
    FROM daily
    QUALIFY o IS NOT NULL
),
cells AS (
    SELECT * EXCLUDE (cell), cell[1] AS sloupec, cell[2] AS old_value, cell[3] AS new_value
    FROM (
        SELECT report_day, unnest([
            ['service_state', o.service_state::VARCHAR, n.service_state::VARCHAR],
            ['status_reason', o.status_reason::VARCHAR, n.status_reason::VARCHAR],
            ['tariff', o.tariff::VARCHAR, n.tariff::VARCHAR],
            ['fee', o.fee::VARCHAR, n.fee::VARCHAR]
        ]) AS cell
        FROM pairs
    )
),
counted AS (
    SELECT *, count(*) AS services FROM cells
    WHERE old_value IS DISTINCT FROM new_value
    GROUP BY ALL
)
SELECT
    report_day,
    sloupec,
    row_number() OVER (
        PARTITION BY report_day, sloupec ORDER BY services DESC, old_value, new_value
    ) AS place,
    old_value,
    new_value,
    services
FROM counted
QUALIFY place <= 10
