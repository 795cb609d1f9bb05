WITH dated AS (
    SELECT
        *,
        min(report_date) FILTER (stav = 'storno') OVER account AS start_storno_date,
        max(report_date) FILTER (stav = 'storno') OVER account AS last_cancelled
    FROM payer_journal
    WHERE id_platce IS NOT NULL AND report_date IS NOT NULL
    WINDOW account AS (PARTITION BY id_platce, cu_ref_no, ca_ref_no)
)
SELECT
    id_platce, cu_ref_no, ca_ref_no, start_storno_date,
    report_date AS resumed_at,
    stav AS resumed_stav,
    last_cancelled > report_date AS cancelled_again
FROM dated
WHERE report_date > start_storno_date AND lower(trim(stav, ' ')) <> 'storno'
QUALIFY row_number() OVER (
    PARTITION BY id_platce, cu_ref_no, ca_ref_no ORDER BY report_date, report_id
) = 1
