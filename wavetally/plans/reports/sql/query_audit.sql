SELECT
    request_id,
    strftime(requested_at, '%Y%m%d_%H%M%S') AS run_stamp,
    query_name AS dotaz,
    regexp_replace(query_text, '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g')
        .replace(chr(10), ' ')
        .replace('    ', ' ') AS sql_text
FROM report_requests
