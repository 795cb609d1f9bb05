WITH fields AS (
    SELECT *, string_split(line_text, ';')[5] AS typed FROM journal_lines
),
parsed AS (
    SELECT *, CASE
        WHEN typed[7:10] <> '0000'
            AND regexp_full_match(typed, '\d\d-\d\d-\d{4}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        THEN try_strptime(typed, ['%d-%m-%Y %H:%M:%S', '%d-%m-%Y'])
    END AS moment
    FROM fields
)
SELECT file_name, line_no, if(length(typed) = 10, moment::DATE, NULL) AS day, moment FROM parsed
