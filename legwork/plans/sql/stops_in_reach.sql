-- Each position of a ping with the nearest stops within 50 metres.
-- uses: projected_pings, projected_stops
SELECT city_id, p.x, p.y, id AS stop_id, name AS stop_name,
       sqrt((p.x - s.x) * (p.x - s.x) + (p.y - s.y) * (p.y - s.y)) AS dist
FROM (SELECT DISTINCT city_id, x, y FROM projected_pings) p JOIN projected_stops s USING (city_id)
WHERE dist <= 50
QUALIFY rank() OVER (PARTITION BY city_id, p.x, p.y ORDER BY dist) = 1
