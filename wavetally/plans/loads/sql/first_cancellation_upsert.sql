WITH split AS (
    SELECT file_name, line_no, [nullif(field, '') FOR field IN string_split(line_text, ';')] AS f
    FROM journal_lines
    WHERE line_no > 1
),
parsed AS (
    SELECT
        file_name,
        line_no,
        try_cast(f[1] AS BIGINT) AS id_platce,
        f[2] AS cu_ref_no,
        f[3] AS ca_ref_no,
        try_cast(f[4] AS BIGINT) AS wave_id,
        CASE
            WHEN f[5][7:10] <> '0000'
                AND regexp_full_match(f[5], '\d\d-\d\d-\d{4}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_strptime(f[5], ['%d-%m-%Y %H:%M:%S', '%d-%m-%Y'])
        END AS report_date,
        f[6] AS stav,
        CASE
            WHEN len(f) <> 6 THEN 'field_count'
            WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_id'
            WHEN NOT regexp_full_match(f[4], '[0-9]{1,18}') THEN 'bad_id'
            WHEN f[5] IS NOT NULL AND report_date IS NULL THEN 'bad_date'
        END AS fault
    FROM split
),
cancellations AS (
    SELECT *, true AS stored FROM payer_journal WHERE stav = 'storno'
    UNION ALL BY NAME
    SELECT *, false AS stored FROM parsed WHERE stav = 'storno' AND fault IS NULL
)
SELECT
    id_platce, cu_ref_no, ca_ref_no,
    min(report_date) AS start_storno_date,
    min(report_date) FILTER (stored) AS previous_date,
    CASE
        WHEN NOT bool_or(stored) THEN 'inserted'
        WHEN start_storno_date IS DISTINCT FROM previous_date THEN 'lowered'
        ELSE 'unchanged'
    END AS action
FROM cancellations
GROUP BY id_platce, cu_ref_no, ca_ref_no
