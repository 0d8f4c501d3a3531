-- Two points form an edge if every point lies to the left of it or on it. The edges are then followed in order.
-- uses: boundary_vertices, city_areas
WITH RECURSIVE points AS MATERIALIZED (
    SELECT DISTINCT area, lon, lat, (lon * 1e7)::BIGINT AS x, (lat * 1e7)::BIGINT AS y FROM boundary_vertices
), edges AS MATERIALIZED (
    SELECT a.area, a.lon, a.lat, b.lon AS next_lon, b.lat AS next_lat
    FROM points a
    JOIN points b ON b.area = a.area AND (a.x, a.y) <> (b.x, b.y)
    JOIN points c ON c.area = a.area
    GROUP BY ALL
    HAVING bool_and(((b.x - a.x) * (c.y - a.y) - (b.y - a.y) * (c.x - a.x),
                     (c.x - a.x) * (b.x - c.x) + (c.y - a.y) * (b.y - c.y)) >= (0, 0))
), ring AS (
    SELECT area, 1 AS position, min((lon, lat))[1] AS lon, min((lon, lat))[2] AS lat, count(*) AS corners
    FROM edges GROUP BY area HAVING count(*) >= 3
    UNION ALL
    SELECT area, position + 1, next_lon, next_lat, corners
    FROM ring JOIN edges USING (area, lon, lat)
    WHERE position < corners
)
SELECT city_id, position, lon, lat FROM ring JOIN city_areas USING (area)
