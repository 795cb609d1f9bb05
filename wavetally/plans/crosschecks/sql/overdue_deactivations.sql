WITH settled AS (
    SELECT if(count(*) > 0, DATE '2026-03-15', DATE '2026-03-15' - 1) AS cutoff
    FROM service_snapshots
    WHERE report_date::DATE = DATE '2026-03-15'
),
services AS (
    SELECT *, upper(trim(service_state, ' ')) AS state
    FROM service_snapshots
    WHERE service_id IS NOT NULL
        AND report_date::DATE BETWEEN (SELECT cutoff FROM settled) AND '2026-03-15'
    QUALIFY row_number() OVER (
        PARTITION BY service_id ORDER BY report_date DESC, report_id DESC
    ) = 1
),
entries AS (
    SELECT *, count(*) FILTER (
        stav IN ('nový', 'ověřeno', 'naplánováno', 'probíhá', 'hotovo', 'chyba', 'pozastaveno')
    ) OVER (PARTITION BY id_platce ORDER BY report_date DESC, report_id DESC) AS live_since
    FROM payer_journal
    WHERE report_date::DATE <= '2026-03-15'
),
payers AS (
    SELECT
        id_platce AS platce_id,
        last(stav ORDER BY report_date, report_id) AS stav,
        min(report_date::DATE) FILTER (stav = 'storno' AND live_since = 0) AS cancelled_on
    FROM entries
    GROUP BY id_platce
)
SELECT
    service_id, wave_id, platce_id, service_type, fee, cancelled_on,
    if(service_type = 'INET', last_day(cancelled_on), cancelled_on) AS due_on,
    DATE '2026-03-15' - due_on AS days_overdue
FROM services JOIN payers USING (platce_id)
WHERE stav = 'storno' AND state IS DISTINCT FROM 'DEACTIVATED' AND days_overdue > 0
