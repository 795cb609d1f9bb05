WITH lists AS (
    SELECT platce_id, [
        regexp_replace(item, '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g')
        FOR item IN string_split(typy_dalsich, ',')
    ].list_filter(lambda item: item <> '') AS items
    FROM detail_new
)
SELECT platce_id, unnest(range(len(items)))::INTEGER AS place, unnest(items) AS item FROM lists
