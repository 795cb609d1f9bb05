WITH cells AS (
    SELECT * EXCLUDE (cell), cell[1] AS sloupec, cell[2] AS value
    FROM (
        SELECT report_date::DATE AS report_day, unnest([
            ['report_id', report_id::VARCHAR],
            ['report_date', report_date::VARCHAR],
            ['loaded_at', loaded_at::VARCHAR],
            ['wave_id', wave_id::VARCHAR],
            ['platce_id', platce_id::VARCHAR],
            ['cu_ref_no', cu_ref_no::VARCHAR],
            ['ca_ref_no', ca_ref_no::VARCHAR],
            ['service_id', service_id::VARCHAR],
            ['replaces_id', replaces_id::VARCHAR],
            ['service_type', service_type::VARCHAR],
            ['service_state', service_state::VARCHAR],
            ['status_reason', status_reason::VARCHAR],
            ['tariff', tariff::VARCHAR],
            ['fee', fee::VARCHAR],
            ['note', note::VARCHAR],
            ['zavaznost', zavaznost::VARCHAR],
            ['pocet_dalsich', pocet_dalsich::VARCHAR]
        ]) AS cell
        FROM service_snapshots
    )
)
SELECT
    report_day,
    sloupec,
    count(*) AS row_count,
    count(*) - count(value) AS null_rows,
    count(DISTINCT value) AS distinct_values,
    max(length(value)) FILTER (sloupec IN (
        'cu_ref_no', 'ca_ref_no', 'service_type', 'service_state', 'status_reason', 'tariff', 'note'
    )) AS max_length
FROM cells
GROUP BY report_day, sloupec
