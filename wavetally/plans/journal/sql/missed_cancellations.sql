SELECT
    id_platce,
    count(*) FILTER (stav = 'storno') AS exact_rows,
    count(*) FILTER (stav <> 'storno') AS variant_rows,
    min(report_date) FILTER (stav = 'storno') AS first_exact,
    min(report_date) FILTER (stav <> 'storno') AS first_variant,
    CASE
        WHEN exact_rows = 0 THEN 'missed'
        WHEN first_variant < coalesce(first_exact, 'infinity') THEN 'late'
        ELSE 'none'
    END AS effect
FROM (SELECT DISTINCT * FROM payer_journal)
WHERE id_platce IS NOT NULL AND lower(trim(stav, ' ')) = 'storno'
GROUP BY id_platce
HAVING variant_rows > 0
