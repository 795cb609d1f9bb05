SELECT
    report_id,
    regexp_replace(note, '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g')
        .replace(chr(10), ' ')
        .replace('    ', ' ') AS note
FROM service_snapshots
