WITH entries AS (
    SELECT *, report_date::DATE AS report_day
    FROM payer_journal
    WHERE id_platce IS NOT NULL AND report_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_platce, report_day ORDER BY report_date DESC, report_id DESC
    ) = 1
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY id_platce ORDER BY report_day)
            - row_number() OVER (PARTITION BY id_platce, stav ORDER BY report_day) AS run
    FROM entries
),
periods AS (
    SELECT
        id_platce, stav,
        min(report_day) AS first_day, max(report_day) AS last_day, count(*) AS entries
    FROM runs
    GROUP BY id_platce, stav, run
)
SELECT
    id_platce,
    row_number() OVER (PARTITION BY id_platce ORDER BY first_day) AS period_no,
    stav, first_day, last_day, entries,
    last_day = max(last_day) OVER (PARTITION BY id_platce) AS is_current
FROM periods
