-- Every field of every staged CSV record, under its header's name. Empty fields are null.
WITH files AS (
    SELECT file_path, regexp_extract_all(body, '(?:"[^"]*"|[^\r\n])+') AS lines FROM staged_files
), records AS (
    SELECT file_path, generate_subscripts(lines, 1) AS line, unnest(lines) AS record FROM files
), split AS (
    SELECT file_path, line, regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields FROM records
), fields AS (
    SELECT file_path, line, generate_subscripts(fields, 1) AS place, unnest(fields) AS field FROM split
)
SELECT f.file_path, f.line,
       map(list(h.field ORDER BY f.place),
           list(nullif(if(f.field LIKE '"%"', replace(f.field[2:-2], '""', '"'), f.field), '') ORDER BY f.place))
               AS text
FROM fields f
JOIN fields h ON h.file_path = f.file_path AND h.place = f.place AND h.line = 1
WHERE f.line > 1
GROUP BY f.file_path, f.line
