-- uses: checked_staged_fields
SELECT file_path, column_name, rule, count(*) AS violations
FROM checked_staged_fields
WHERE rule IS NOT NULL
GROUP BY ALL
