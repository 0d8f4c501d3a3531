-- uses: aggregate_paths, projected_segments, projected_stops
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT city_id, [lon1, lat1] AS point, [lon2, lat2] AS other, x1 AS x, y1 AS y, metres FROM projected_segments
    WHERE drivable
    UNION ALL
    SELECT city_id, [lon2, lat2], [lon1, lat1], x1 + dx, y1 + dy, metres FROM projected_segments WHERE drivable
), snapped AS MATERIALIZED (
    SELECT city_id, id, first(point ORDER BY dist, point) AS point
    FROM (
        SELECT city_id, id, point, sqrt((s.x - e.x) ^ 2 + (s.y - e.y) ^ 2) AS dist FROM projected_stops s
        JOIN edges e USING (city_id)
    )
    WHERE dist <= 200
    GROUP BY ALL
), best(city_id, id, point, metres) USING KEY (city_id, id, point) AS (
    SELECT city_id, id, point, 0::DOUBLE FROM snapped
    UNION ALL
    SELECT b.city_id, b.id, e.other, min(b.metres + e.metres)
    FROM best b
    JOIN edges e ON e.city_id = b.city_id AND e.point = b.point
    LEFT JOIN recurring.best known ON known.city_id = b.city_id AND known.id = b.id AND known.point = e.other
    WHERE b.metres + e.metres <= 5000 AND b.metres + e.metres < coalesce(known.metres, 'inf')
    GROUP BY b.city_id, b.id, e.other
)
SELECT p.city_id, id_from, id_to, b.metres AS road_metres
FROM aggregate_paths p
LEFT JOIN snapped s ON s.city_id = p.city_id AND s.id = id_to
LEFT JOIN best b ON b.city_id = p.city_id AND b.id = id_from AND b.point = s.point
WHERE id_from <> id_to
