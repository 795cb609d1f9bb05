WITH daily AS (
    SELECT *, report_date::DATE AS report_day
    FROM service_snapshots
    WHERE service_id IS NOT NULL AND report_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY service_id, report_day ORDER BY report_date DESC, report_id DESC
    ) = 1
),
cells AS (
    SELECT * EXCLUDE (cell), cell[1] AS sloupec, cell[2] AS value
    FROM (
        SELECT service_id, report_day, unnest([
            ['service_state', service_state::VARCHAR],
            ['tariff', tariff::VARCHAR],
            ['fee', fee::VARCHAR],
            ['cu_ref_no', cu_ref_no::VARCHAR],
            ['ca_ref_no', ca_ref_no::VARCHAR]
        ]) AS cell
        FROM daily
    )
),
middles AS (
    SELECT * FROM cells
    WINDOW history AS (PARTITION BY service_id, sloupec ORDER BY report_day)
    QUALIFY lag(report_day) OVER history IS NOT NULL
        AND lead(report_day) OVER history IS NOT NULL
        AND lag(value) OVER history IS NOT DISTINCT FROM lead(value) OVER history
        AND lag(value) OVER history IS DISTINCT FROM value
)
SELECT
    service_id,
    sloupec,
    count(*) AS flaps,
    min(report_day) AS first_day,
    max(report_day) AS last_day
FROM middles
GROUP BY ALL
