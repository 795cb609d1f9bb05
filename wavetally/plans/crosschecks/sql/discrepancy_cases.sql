WITH days AS (
    SELECT service_id, report_date::DATE AS day, wave_id, platce_id, service_state
    FROM service_snapshots
    WHERE service_id IS NOT NULL AND report_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY service_id, day ORDER BY report_date DESC, report_id DESC
    ) = 1
),
judged AS (
    SELECT *, (
        SELECT last(stav ORDER BY report_date, report_id)
        FROM payer_journal
        WHERE id_platce = platce_id AND report_date::DATE <= day
    ) IS NOT DISTINCT FROM 'storno' AS cancelled
    FROM days
),
findings AS (
    SELECT
        *,
        CASE
            WHEN service_state = 'ACTIVE' AND cancelled THEN 'still_active'
            WHEN service_state = 'DEACTIVATED' AND platce_id IS NOT NULL AND NOT cancelled
                THEN 'cut_off'
        END AS finding,
        lead(day) OVER (PARTITION BY service_id ORDER BY day) AS next_day,
        row_number() OVER (PARTITION BY service_id ORDER BY day) AS place
    FROM judged
),
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY service_id, finding ORDER BY day) AS run
    FROM findings
    WHERE finding IS NOT NULL
)
SELECT
    service_id,
    min(day) AS opened_on,
    finding,
    last(wave_id ORDER BY day) AS wave_id,
    last(platce_id ORDER BY day) AS platce_id,
    max(day) AS last_seen,
    last(next_day ORDER BY day) AS closed_on,
    CASE
        WHEN closed_on IS NOT NULL THEN 'closed'
        WHEN last_seen = (SELECT max(day) FROM days) THEN 'open'
        ELSE 'unreported'
    END AS status
FROM runs
GROUP BY service_id, finding, run
