WITH dated AS (
    SELECT *, report_date::DATE AS report_day
    FROM payer_journal
    WHERE wave_id IS NOT NULL AND id_platce IS NOT NULL AND report_date IS NOT NULL
),
payers AS (
    SELECT wave_id, id_platce, min(report_day) FILTER (stav = 'storno') AS cancelled_on
    FROM dated
    GROUP BY ALL
)
SELECT
    wave_id,
    report_day,
    count(*) FILTER (cancelled_on = report_day) AS new_cancelled,
    count(*) FILTER (cancelled_on <= report_day) AS total_cancelled,
    total_cancelled / count(*) AS cancelled_share
FROM (SELECT DISTINCT wave_id, report_day FROM dated) JOIN payers USING (wave_id)
GROUP BY wave_id, report_day
