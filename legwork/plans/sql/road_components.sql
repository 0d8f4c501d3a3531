-- uses: road_segments
WITH RECURSIVE vertices AS (
    SELECT city_id, id, lon1 AS lon, lat1 AS lat FROM road_segments WHERE drivable
    UNION SELECT city_id, id, lon2, lat2 FROM road_segments WHERE drivable
), links AS MATERIALIZED (
    SELECT DISTINCT city_id, a.id, b.id AS other FROM vertices a JOIN vertices b USING (city_id, lon, lat)
), reach AS (
    SELECT city_id, id, id AS root FROM vertices
    UNION
    SELECT city_id, other, root FROM reach JOIN links USING (city_id, id) WHERE root < other
)
SELECT city_id, id, min(root) AS component_id, count(*) OVER (PARTITION BY city_id, min(root)) AS road_count
FROM reach
GROUP BY city_id, id
