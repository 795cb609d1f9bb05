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
payers AS (
    SELECT
        id_platce AS platce_id,
        last(stav ORDER BY report_date, report_id) AS stav,
        min(report_date::DATE) FILTER (stav = 'storno') AS cancelled_on
    FROM payer_journal
    WHERE report_date::DATE <= '2026-03-15'
    GROUP BY id_platce
)
SELECT
    platce_id,
    count(*) AS services,
    count(*) FILTER (state = 'PENDING') AS pending,
    count(*) FILTER (state = 'SUSPENDED') AS suspended,
    coalesce(sum(fee) FILTER (state IN ('PENDING', 'SUSPENDED')), 0)::DECIMAL(22, 2) AS fee_at_stake
FROM services JOIN payers USING (platce_id)
WHERE stav = 'hotovo'
GROUP BY platce_id
HAVING pending + suspended > 0
