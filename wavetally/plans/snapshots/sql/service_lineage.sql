WITH RECURSIVE links AS (
    SELECT service_id, arg_max(replaces_id, report_id) AS predecessor
    FROM service_snapshots
    WHERE replaces_id <> service_id
    GROUP BY service_id
),
walks AS (
    SELECT DISTINCT service_id, service_id AS reached, [service_id] AS path
    FROM service_snapshots
    WHERE service_id IS NOT NULL
    UNION ALL
    SELECT walks.service_id, predecessor, list_append(path, predecessor)
    FROM walks JOIN links ON reached = links.service_id
    WHERE NOT list_contains(path, predecessor)
),
ends AS (
    SELECT *, reached NOT IN (SELECT service_id FROM links) AS arrived
    FROM walks
    QUALIFY row_number() OVER (PARTITION BY service_id ORDER BY len(path) DESC) = 1
)
SELECT
    service_id,
    if(arrived, reached, NULL) AS root_id,
    if(arrived, len(path) - 1, NULL) AS hops,
    CASE
        WHEN NOT arrived THEN 'loop'
        WHEN reached IN (SELECT service_id FROM ends) THEN 'complete'
        ELSE 'dangling'
    END AS status
FROM ends
