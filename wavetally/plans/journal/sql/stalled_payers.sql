WITH entries AS (
    SELECT *, report_date::DATE AS report_day
    FROM payer_journal
    WHERE id_platce IS NOT NULL AND report_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_platce, report_day ORDER BY report_date DESC, report_id DESC
    ) = 1
),
streaks AS (
    SELECT now.id_platce, now.wave_id, now.stav, min(since.report_day) AS in_state_since
    FROM entries now JOIN entries since USING (id_platce)
    WHERE now.report_day = '2026-03-15' AND NOT EXISTS (
        FROM entries other
        WHERE other.id_platce = now.id_platce
            AND other.report_day BETWEEN since.report_day AND now.report_day
            AND other.stav IS DISTINCT FROM now.stav
    )
    GROUP BY ALL
)
SELECT *, DATE '2026-03-15' - in_state_since AS days_in_state
FROM streaks
WHERE days_in_state >= 7 AND (stav IS NULL OR stav NOT IN ('hotovo', 'storno'))
