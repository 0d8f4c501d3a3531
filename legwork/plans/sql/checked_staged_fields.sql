-- One row per staged record and declared column: its text if that fits the type, and the rule it breaks.
-- uses: staged_fields, column_rules
WITH records AS (
    SELECT *,
           try_strptime(regexp_extract(file_path, '^(?:cities|routes)_(\d{4}_\d\d_\d\d)', 1), '%Y_%m_%d')::DATE
               AS snapshot_date,
           CASE WHEN file_path LIKE '%/%' THEN 'telemetry'
                WHEN snapshot_date IS NOT NULL THEN split_part(file_path, '_', 1) END AS table_name
    FROM staged_fields
    WHERE regexp_matches(file_path, 'csv[^/]*$')
)
SELECT file_path, line, table_name, snapshot_date, column_name, text[column_name] AS raw,
       if(CASE kind
              WHEN 'text' THEN true
              WHEN 'double' THEN regexp_full_match(raw, '[-+.\deE]+') AND isfinite(try_cast(raw AS DOUBLE))
              WHEN 'int' THEN regexp_full_match(raw, '[-+]?\d+(\.0+)?') AND try_cast(raw AS INT) IS NOT NULL
              WHEN 'bigint' THEN regexp_full_match(raw, '[-+]?\d+(\.0+)?') AND try_cast(raw AS BIGINT) IS NOT NULL
              ELSE regexp_full_match(raw, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
                   AND try_cast(raw AS TIMESTAMP) IS NOT NULL
          END, raw, NULL) AS fitting,
       CASE WHEN raw IS NULL THEN if(required, 'missing', NULL)
            WHEN fitting IS NULL THEN 'type'
            WHEN length(raw) > max_length THEN 'length' END AS rule
FROM records JOIN column_rules USING (table_name)
