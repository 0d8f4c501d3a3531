-- uses: read_dimension_snapshots
WITH staged_cities AS (
    SELECT * FROM read_dimension_snapshots WHERE table_name = 'cities'
), staged_routes AS (
    SELECT snapshot_date, id, name, city_id,
           (SELECT max(c.snapshot_date) FROM staged_cities c WHERE c.snapshot_date <= r.snapshot_date) AS cities_date
    FROM read_dimension_snapshots r
    WHERE table_name = 'routes' AND city_id IS NOT NULL
)
SELECT * FROM staged_routes r
WHERE NOT EXISTS (SELECT 1 FROM staged_cities c WHERE c.snapshot_date = r.cities_date AND c.id = r.city_id)
