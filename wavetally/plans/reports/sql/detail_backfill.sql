WITH cancellations AS (
    SELECT
        wave_id,
        report_date::DATE AS report_day,
        list(id_platce) AS payers,
        bool_or(id_platce IS NULL) AS blocked
    FROM payer_journal
    WHERE stav = 'storno'
    GROUP BY ALL
),
judged AS (
    SELECT *, payers IS NULL OR NOT (blocked OR list_contains(payers, platce_id)) AS in_detail
    FROM (SELECT *, report_date::DATE AS report_day FROM service_snapshots)
    LEFT JOIN cancellations USING (wave_id, report_day)
    WHERE wave_id IS NOT NULL AND report_date IS NOT NULL
)
SELECT
    wave_id,
    report_day,
    count(*) AS summary_rows,
    count(*) FILTER (in_detail) AS detail_rows,
    count(DISTINCT platce_id) FILTER (in_detail) AS detail_payers,
    coalesce(sum(fee) FILTER (in_detail), 0)::DECIMAL(22, 2) AS detail_fee,
    coalesce(bool_or(blocked), false) AS blocked
FROM judged
GROUP BY wave_id, report_day
