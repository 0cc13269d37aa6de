-- Every record of every export as a list of unquoted fields. The header is record 0.
WITH files AS (
    SELECT file_id,
        list_filter(
            regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])+\n?'),
            lambda line: line <> chr(13) || chr(10)
        ) AS lines
    FROM checkin_exports
), records AS (
    SELECT file_id, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line FROM files
)
SELECT file_id, record_no,
    list_transform(
        regexp_extract_all(',' || regexp_replace(line, '\r?\n$', ''), ',((?:"[^"]*"|[^",])*)', 1),
        lambda field: nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) AS fields
FROM records
