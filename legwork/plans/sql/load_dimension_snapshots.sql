-- uses: read_dimension_snapshots
WITH sound AS (
    SELECT table_name, snapshot_date
    FROM read_dimension_snapshots
    GROUP BY table_name, snapshot_date
    HAVING count(DISTINCT id) = count(*) AND count(name) = count(*)
       AND max(greatest(length(name), length(type))) <= 255
       AND (table_name = 'routes' OR count(DISTINCT name) = count(*))
), new_cities AS (
    SELECT * FROM read_dimension_snapshots
    WHERE table_name = 'cities' AND snapshot_date = (SELECT max(snapshot_date) FROM sound WHERE table_name = 'cities')
), final_cities AS (
    SELECT id, name, snapshot_date FROM new_cities
    UNION ALL
    SELECT id, name, NULL FROM cities WHERE NOT EXISTS (SELECT 1 FROM new_cities)
), linked AS (
    SELECT snapshot_date FROM sound WHERE table_name = 'routes'
    EXCEPT
    SELECT r.snapshot_date FROM read_dimension_snapshots r ANTI JOIN final_cities c ON c.id = r.city_id
    WHERE table_name = 'routes'
)
SELECT table_name, id, name, type, city_id, snapshot_date FROM read_dimension_snapshots
WHERE table_name = 'routes' AND snapshot_date = (SELECT max(snapshot_date) FROM linked)
UNION ALL
SELECT 'routes', id, name, type, city_id, NULL FROM routes WHERE NOT EXISTS (SELECT 1 FROM linked)
UNION ALL
SELECT 'cities', id, name, NULL, NULL, snapshot_date FROM final_cities
