WITH gone AS (
    SELECT
        platce_id,
        nullif(lower(trim(ca_ref_no, ' ')), '') AS account,
        nullif(lower(trim(payer_name, ' ')), '') AS name
    FROM detail_old ANTI JOIN detail_new USING (platce_id)
    WHERE platce_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY platce_id) = 1
),
arrived AS (
    SELECT
        platce_id,
        nullif(lower(trim(ca_ref_no, ' ')), '') AS account,
        nullif(lower(trim(payer_name, ' ')), '') AS name
    FROM detail_new ANTI JOIN detail_old USING (platce_id)
    WHERE platce_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY platce_id) = 1
),
measured AS (
    -- DuckDB counts edits in bytes, so each pair is first respelt with one byte per character.
    SELECT
        o.platce_id AS old_platce_id,
        n.platce_id AS new_platce_id,
        coalesce(o.account = n.account, false) AS same_account,
        array_to_string(list_sort(list_distinct(string_split(o.name || n.name, ''))), '') AS used,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes,
        levenshtein(translate(o.name, used, bytes), translate(n.name, used, bytes)) AS name_distance
    FROM gone o
    JOIN arrived n ON o.account = n.account OR abs(length(o.name) - length(n.name)) <= 1
)
SELECT old_platce_id, new_platce_id, same_account, name_distance
FROM measured
WHERE same_account OR name_distance <= 1
