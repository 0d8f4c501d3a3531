-- uses: checked_staged_fields
SELECT table_name, snapshot_date, v['id']::BIGINT AS id, v['name'] AS name, v['type'] AS type,
       v['city_id']::BIGINT AS city_id
FROM (
    SELECT table_name, snapshot_date, map_from_entries(list((column_name, fitting))) AS v
    FROM checked_staged_fields
    WHERE table_name <> 'telemetry'
    GROUP BY table_name, snapshot_date, file_path, line
)
