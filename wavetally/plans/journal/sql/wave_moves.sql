WITH entries AS (
    SELECT *, report_date::DATE AS report_day
    FROM payer_journal
    WHERE id_platce IS NOT NULL AND report_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_platce, report_day ORDER BY report_date DESC, report_id DESC
    ) = 1
),
steps AS (
    SELECT *, lag(wave_id) OVER (PARTITION BY id_platce ORDER BY report_day) AS from_wave
    FROM entries
    WHERE wave_id IS NOT NULL
)
SELECT
    from_wave,
    wave_id AS to_wave,
    count(*) AS moves,
    count(DISTINCT id_platce) AS payers,
    count(*) FILTER (stav = 'storno') AS cancelled_moves,
    min(report_day) AS first_day,
    max(report_day) AS last_day
FROM steps
WHERE from_wave <> wave_id
GROUP BY ALL
