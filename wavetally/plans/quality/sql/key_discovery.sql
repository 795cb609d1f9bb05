WITH dated AS (
    SELECT DISTINCT * FROM service_snapshots WHERE report_date IS NOT NULL
),
cells AS (
    SELECT * EXCLUDE (cell), cell[1] AS sloupec, cell[2] AS value
    FROM (
        SELECT report_id, report_date, unnest([
            ['ca_ref_no', ca_ref_no::VARCHAR],
            ['cu_ref_no', cu_ref_no::VARCHAR],
            ['platce_id', platce_id::VARCHAR],
            ['service_id', service_id::VARCHAR],
            ['service_type', service_type::VARCHAR]
        ]) AS cell
        FROM dated
    )
),
headers AS (
    SELECT unnest(['ca_ref_no', 'cu_ref_no', 'platce_id', 'service_id', 'service_type']) AS name
),
candidates AS (
    SELECT a.name AS one, b.name AS two, concat_ws(',', a.name, nullif(b.name, a.name)) AS candidate
    FROM headers a JOIN headers b ON a.name <= b.name
),
sizes AS (
    SELECT
        a.sloupec AS one,
        b.sloupec AS two,
        a.value IS NULL OR b.value IS NULL AS has_null,
        count(*) AS size
    FROM cells a JOIN cells b ON a.report_id = b.report_id AND a.sloupec <= b.sloupec
    GROUP BY a.sloupec, b.sloupec, a.report_date, a.value, b.value
)
SELECT
    candidate,
    coalesce(sum(size) FILTER (has_null), 0)::BIGINT AS null_rows,
    count(*) FILTER (NOT has_null) AS key_values,
    coalesce(sum(size) FILTER (NOT has_null AND size > 1), 0)::BIGINT AS clashing_rows,
    coalesce(max(size) FILTER (NOT has_null), 0) AS largest_group
FROM candidates LEFT JOIN sizes USING (one, two)
GROUP BY candidate
