WITH parsed AS (
    SELECT
        request_id,
        [
            regexp_replace(item, '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g')
            FOR item IN string_split(coalesce(wave_list, ''), ',')
        ].list_filter(lambda item: item <> '') AS wave_items,
        CASE
            WHEN as_of_text IS NULL THEN requested_at::DATE
            WHEN regexp_full_match(as_of_text, '\d\d-\d\d-\d{4}') AND as_of_text[7:] <> '0000'
                THEN try_strptime(as_of_text, '%d-%m-%Y')::DATE
        END AS as_of,
        list_bool_and([regexp_full_match(item, '[0-9]{1,18}') FOR item IN wave_items]) AS all_ids
    FROM report_requests
),
unlisted AS (
    SELECT request_id
    FROM (SELECT request_id, unnest(wave_items) AS item FROM parsed)
    WHERE try_cast(item AS BIGINT) NOT IN (SELECT id FROM migration_waves)
)
SELECT
    request_id,
    wave_items,
    as_of,
    strftime(as_of - 1, '%d-%m-%Y') AS fallback_text,
    CASE
        WHEN len(wave_items) = 0 THEN 'no_waves'
        WHEN NOT all_ids THEN 'bad_wave'
        WHEN as_of IS NULL THEN 'bad_date'
        WHEN request_id IN (SELECT request_id FROM unlisted) THEN 'unknown_wave'
        ELSE 'ok'
    END AS status
FROM parsed
