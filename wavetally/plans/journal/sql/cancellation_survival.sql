WITH payers AS (
    SELECT
        first(wave_id ORDER BY report_date, report_id) AS wave_id,
        min(report_date) FILTER (stav = 'storno') AS cancelled_at,
        coalesce(cancelled_at, max(report_date))::DATE - min(report_date)::DATE AS days_in
    FROM payer_journal
    WHERE id_platce IS NOT NULL AND report_date IS NOT NULL
    GROUP BY id_platce
),
ends AS (
    SELECT
        wave_id,
        days_in,
        (sum(count(*)) OVER (PARTITION BY wave_id ORDER BY days_in DESC))::BIGINT AS at_risk,
        count(cancelled_at) AS cancelled,
        count(*) - count(cancelled_at) AS censored
    FROM payers
    GROUP BY wave_id, days_in
)
SELECT *, product(1 - cancelled / at_risk) OVER (PARTITION BY wave_id ORDER BY days_in) AS survival
FROM ends
