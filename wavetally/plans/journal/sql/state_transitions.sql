WITH entries AS (
    SELECT *, report_date::DATE AS report_day
    FROM payer_journal
    WHERE id_platce IS NOT NULL AND report_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_platce, report_day ORDER BY report_date DESC, report_id DESC
    ) = 1
),
steps AS (
    SELECT wave_id, lag(stav) OVER history AS from_stav, stav AS to_stav
    FROM entries
    WINDOW history AS (PARTITION BY id_platce ORDER BY report_day)
    QUALIFY row_number() OVER history > 1
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY wave_id, from_stav) AS share
FROM (SELECT *, count(*) AS transitions FROM steps GROUP BY ALL)
