WITH s AS (
    SELECT
        report_date::DATE AS report_day,
        platce_id,
        count(*) AS row_count,
        list(DISTINCT wave_id) AS waves
    FROM service_snapshots
    WHERE platce_id IS NOT NULL AND report_date IS NOT NULL
    GROUP BY ALL
),
j AS (
    SELECT
        report_date::DATE AS report_day,
        id_platce AS platce_id,
        count(*) AS row_count,
        list(DISTINCT wave_id) AS waves
    FROM payer_journal
    WHERE id_platce IS NOT NULL AND report_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    report_day,
    platce_id,
    CASE
        WHEN j.row_count IS NULL THEN 'no_journal'
        WHEN s.row_count IS NULL THEN 'no_services'
        WHEN NOT list_has_any(s.waves, j.waves) THEN 'other_wave'
    END AS problem,
    coalesce(s.row_count, 0) AS service_rows,
    coalesce(j.row_count, 0) AS journal_rows,
    list_min(s.waves) AS service_wave,
    list_min(j.waves) AS journal_wave
FROM s FULL JOIN j USING (report_day, platce_id)
WHERE problem IS NOT NULL
    AND report_day IN (SELECT report_day FROM s INTERSECT SELECT report_day FROM j)
