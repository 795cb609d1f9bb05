WITH pooled AS (
    SELECT platce_id, cu_ref_no, ca_ref_no FROM service_snapshots
    UNION
    SELECT id_platce, cu_ref_no, ca_ref_no FROM payer_journal
),
uses AS (
    SELECT
        *,
        nullif(upper(trim(cu_ref_no, ' ')), '') AS customer,
        nullif(upper(trim(ca_ref_no, ' ')), '') AS account,
        count(DISTINCT platce_id) OVER (PARTITION BY account) AS account_payers
    FROM pooled
    WHERE platce_id IS NOT NULL
)
SELECT
    platce_id,
    count(DISTINCT cu_ref_no) FILTER (customer IS NOT NULL) AS spellings,
    count(DISTINCT customer) AS customers,
    count(DISTINCT account) AS accounts,
    count(DISTINCT account) FILTER (account_payers > 1) AS shared_accounts
FROM uses
GROUP BY platce_id
HAVING spellings > 1 OR shared_accounts > 0
