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
aligned AS (
    SELECT report_day, previous_day, service_id, o, n
    FROM (
        SELECT steps.*, service_id, daily AS o
        FROM steps JOIN daily ON daily.report_day = steps.previous_day
    ) FULL JOIN (
        SELECT steps.*, service_id, daily AS n
        FROM steps JOIN daily ON daily.report_day = steps.report_day
    ) USING (report_day, previous_day, service_id)
),
cells AS (
    SELECT * EXCLUDE (cell), cell[1] AS sloupec, cell[2] AS old_value, cell[3] AS new_value
    FROM (
        SELECT *, unnest([
            ['wave_id', o.wave_id::VARCHAR, n.wave_id::VARCHAR],
            ['platce_id', o.platce_id::VARCHAR, n.platce_id::VARCHAR],
            ['cu_ref_no', o.cu_ref_no::VARCHAR, n.cu_ref_no::VARCHAR],
            ['ca_ref_no', o.ca_ref_no::VARCHAR, n.ca_ref_no::VARCHAR],
            ['replaces_id', o.replaces_id::VARCHAR, n.replaces_id::VARCHAR],
            ['service_type', o.service_type::VARCHAR, n.service_type::VARCHAR],
            ['service_state', o.service_state::VARCHAR, n.service_state::VARCHAR],
            ['status_reason', o.status_reason::VARCHAR, n.status_reason::VARCHAR],
            ['tariff', o.tariff::VARCHAR, n.tariff::VARCHAR],
            ['fee', o.fee::VARCHAR, n.fee::VARCHAR],
            ['note', o.note::VARCHAR, n.note::VARCHAR]
        ]) AS cell
        FROM aligned
        WHERE o IS NOT NULL AND n IS NOT NULL
    )
)
SELECT
    report_day, previous_day, service_id, 'changed' AS kind, o.platce_id, o.cu_ref_no, o.ca_ref_no,
    sloupec, old_value, new_value
FROM cells
WHERE old_value IS DISTINCT FROM new_value
UNION ALL BY NAME
SELECT report_day, previous_day, service_id, 'new' AS kind, n.platce_id, n.cu_ref_no, n.ca_ref_no
FROM aligned
WHERE o IS NULL
UNION ALL BY NAME
SELECT
    report_day, previous_day, service_id, 'missing' AS kind, o.platce_id, o.cu_ref_no, o.ca_ref_no
FROM aligned
WHERE n IS NULL
