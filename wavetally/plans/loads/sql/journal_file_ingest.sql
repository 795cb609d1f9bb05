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
)
SELECT
    file_name,
    line_no,
    CASE
        WHEN EXISTS (
            FROM payer_journal j
            WHERE j.id_platce IS NOT DISTINCT FROM p.id_platce
                AND j.cu_ref_no IS NOT DISTINCT FROM p.cu_ref_no
                AND j.ca_ref_no IS NOT DISTINCT FROM p.ca_ref_no
                AND j.wave_id IS NOT DISTINCT FROM p.wave_id
                AND j.report_date IS NOT DISTINCT FROM p.report_date
                AND j.stav IS NOT DISTINCT FROM p.stav
        ) THEN 'known'
        WHEN row_number() OVER (
            PARTITION BY id_platce, cu_ref_no, ca_ref_no, wave_id, report_date, stav
            ORDER BY file_name, line_no
        ) > 1 THEN 'repeat'
        ELSE 'added'
    END AS status,
    id_platce, cu_ref_no, ca_ref_no, wave_id, report_date, stav
FROM parsed p
WHERE fault IS NULL
UNION ALL BY NAME
SELECT file_name, line_no, fault AS status FROM parsed WHERE fault IS NOT NULL
