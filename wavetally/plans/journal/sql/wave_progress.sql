WITH entries AS (
    SELECT *, report_date::DATE AS report_day
    FROM payer_journal
    WHERE id_platce IS NOT NULL AND report_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_platce, report_day ORDER BY report_date DESC, report_id DESC
    ) = 1
)
SELECT
    wave_id,
    report_day,
    description,
    count(*) AS payers,
    count(*) FILTER (stav = 'hotovo') AS done,
    count(*) FILTER (stav = 'chyba') AS failed,
    count(*) FILTER (stav = 'storno') AS cancelled,
    count(*) FILTER (stav IS NULL OR stav NOT IN ('hotovo', 'chyba', 'storno')) AS under_way,
    done / nullif(payers - cancelled, 0) AS done_share
FROM entries LEFT JOIN migration_waves ON wave_id = id
GROUP BY wave_id, report_day, description
