WITH states AS (
    SELECT * FROM payer_journal
    WHERE id_platce IS NOT NULL AND report_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_platce, report_date ORDER BY report_id DESC) = 1
)
SELECT
    s.report_id, s.report_date, s.platce_id, s.service_id,
    j.report_id AS journal_id, j.report_date AS stav_date, j.stav
FROM (SELECT DISTINCT * FROM service_snapshots) s
ASOF LEFT JOIN states j ON s.platce_id = j.id_platce AND s.report_date >= j.report_date
