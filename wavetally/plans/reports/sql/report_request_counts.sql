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
asked AS (
    SELECT
        request_id,
        try_cast(wave_items AS BIGINT[]) AS waves,
        if((SELECT max(report_date) FROM service_snapshots) >= as_of, as_of, as_of - 1) AS cutoff
    FROM parsed
    WHERE all_ids AND as_of IS NOT NULL
),
summary AS (
    SELECT request_id, platce_id
    FROM asked JOIN service_snapshots ON list_contains(waves, wave_id) AND report_date >= cutoff
),
cancellations AS (
    SELECT request_id, id_platce
    FROM asked JOIN payer_journal ON list_contains(waves, wave_id) AND report_date >= cutoff
    WHERE stav = 'storno'
),
detail AS (
    SELECT * FROM summary s
    WHERE platce_id NOT IN (SELECT id_platce FROM cancellations c WHERE c.request_id = s.request_id)
)
SELECT
    request_id,
    cutoff,
    (SELECT count(*) FROM summary WHERE request_id = asked.request_id) AS summary_rows,
    (SELECT count(*) FROM detail WHERE request_id = asked.request_id) AS detail_rows
FROM asked
