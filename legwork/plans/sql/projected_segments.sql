-- uses: road_segments, projected_positions
SELECT s.*, a.x AS x1, a.y AS y1, b.x - a.x AS dx, b.y - a.y AS dy, sqrt(dx * dx + dy * dy) AS metres
FROM road_segments s
JOIN projected_positions a ON a.city_id = s.city_id AND a.lon = lon1 AND a.lat = lat1
JOIN projected_positions b ON b.city_id = s.city_id AND b.lon = lon2 AND b.lat = lat2
