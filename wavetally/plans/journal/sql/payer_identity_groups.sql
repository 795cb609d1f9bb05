WITH RECURSIVE named AS (
    SELECT * FROM payer_journal WHERE id_platce IS NOT NULL
),
uses AS (
    SELECT id_platce, 'customer ' || nullif(upper(trim(cu_ref_no, ' ')), '') AS reference FROM named
    UNION
    SELECT id_platce, 'account ' || nullif(upper(trim(ca_ref_no, ' ')), '') FROM named
),
reachable AS (
    SELECT id_platce, id_platce AS other FROM named
    UNION
    SELECT reachable.id_platce, b.id_platce
    FROM reachable JOIN uses a ON other = a.id_platce JOIN uses b USING (reference)
),
members AS (
    SELECT id_platce, min(other) AS group_id FROM reachable GROUP BY id_platce
),
sizes AS (
    SELECT
        group_id,
        count(DISTINCT id_platce) AS group_payers,
        count(DISTINCT wave_id) AS group_waves,
        count(DISTINCT id_platce) FILTER (stav = 'storno') AS group_cancelled
    FROM named JOIN members USING (id_platce)
    GROUP BY group_id
)
SELECT * FROM members JOIN sizes USING (group_id)
