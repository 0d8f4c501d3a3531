-- Every street against every served stop of its city.
-- uses: served_stops, projected_stops, projected_segments
WITH distances AS (
    SELECT city_id, road_id, stop_id, bus_id, min(sqrt((x - x1 - t * dx) ^ 2 + (y - y1 - t * dy) ^ 2)) AS dist
    FROM (
        SELECT r.*, r.id AS road_id, stop_id, bus_id, x, y,
               if(metres = 0, 0, least(1, greatest(0, ((x - x1) * dx + (y - y1) * dy) / (metres * metres)))) AS t
        FROM projected_segments r
        JOIN served_stops s ON s.city_id = r.city_id
        JOIN projected_stops p ON p.city_id = s.city_id AND p.id = stop_id
    )
    GROUP BY ALL
), streets AS (
    SELECT DISTINCT city_id, id AS road_id FROM road_segments SEMI JOIN served_stops USING (city_id)
    WHERE regexp_matches(highway, 'residential|living_street')
)
SELECT city_id, road_id, min(stop_id) FILTER (dist <= nearest + 0.001) AS stop_id, min(dist) AS metres,
       count(DISTINCT bus_id) FILTER (dist <= 400) AS route_count
FROM streets
LEFT JOIN (SELECT *, min(dist) OVER (PARTITION BY city_id, road_id) AS nearest FROM distances) USING (city_id, road_id)
GROUP BY ALL
