-- uses: read_dimension_snapshots
SELECT table_name, snapshot_date, column_name, key_value, count(*) AS copies
FROM (
    SELECT table_name, snapshot_date, 'id' AS column_name, id::VARCHAR AS key_value FROM read_dimension_snapshots
    UNION ALL
    SELECT table_name, snapshot_date, 'name', name FROM read_dimension_snapshots WHERE table_name = 'cities'
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
