-- uses: read_dimension_snapshots
WITH staged AS (
    SELECT DISTINCT *, dense_rank() OVER (ORDER BY snapshot_date) AS edition
    FROM read_dimension_snapshots
    WHERE table_name = 'routes'
), present AS (
    SELECT * FROM staged WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id, edition) = 1
), runs AS (
    SELECT id, name, type, city_id, min(snapshot_date) AS valid_from, max(edition) AS last_edition
    FROM (
        SELECT *, edition - row_number() OVER (PARTITION BY id, name, type, city_id ORDER BY edition) AS run
        FROM present
    )
    GROUP BY id, name, type, city_id, run
)
SELECT id, valid_from, (SELECT min(snapshot_date) FROM staged WHERE edition > last_edition) AS valid_to, name, type,
       city_id
FROM runs
