WITH dated AS (
    SELECT DISTINCT *, report_date::DATE AS report_day
    FROM service_snapshots
    WHERE wave_id IS NOT NULL AND report_date IS NOT NULL
),
cells AS (
    SELECT * EXCLUDE (cell), cell[1] AS sloupec, cell[2] AS value
    FROM (
        SELECT wave_id, report_day, unnest([
            ['service_type', service_type::VARCHAR],
            ['service_state', service_state::VARCHAR],
            ['status_reason', status_reason::VARCHAR],
            ['tariff', tariff::VARCHAR],
            ['fee', fee::VARCHAR]
        ]) AS cell
        FROM dated
    )
),
shares AS (
    SELECT *, count(*) / sum(count(*)) OVER (PARTITION BY wave_id, report_day, sloupec) AS share
    FROM cells
    GROUP BY wave_id, report_day, sloupec, value
),
steps AS (
    SELECT *, lag(report_day) OVER (PARTITION BY wave_id ORDER BY report_day) AS previous_day
    FROM (SELECT DISTINCT wave_id, report_day FROM dated)
    QUALIFY previous_day IS NOT NULL
),
compared AS (
    SELECT
        steps.*, sloupec, value,
        coalesce(sum(share) FILTER (shares.report_day = steps.previous_day), 0) AS old_share,
        coalesce(sum(share) FILTER (shares.report_day = steps.report_day), 0) AS new_share
    FROM steps JOIN shares
        ON steps.wave_id = shares.wave_id AND shares.report_day IN (steps.report_day, previous_day)
    GROUP BY ALL
)
SELECT
    wave_id, report_day, sloupec, previous_day,
    sum(abs(new_share - old_share)) / 2 AS drift,
    count(*) FILTER (old_share = 0) AS unseen_values
FROM compared
GROUP BY ALL
