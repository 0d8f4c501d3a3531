-- Each position of a ping with its distance to every drivable road within 50 metres.
-- uses: projected_pings, projected_segments
SELECT city_id, x, y, id AS road_id, min(dist) AS dist
FROM (
    SELECT *, if(metres = 0, 0, least(1, greatest(0, ((x - x1) * dx + (y - y1) * dy) / (metres * metres)))) AS t,
           x - x1 - t * dx AS east, y - y1 - t * dy AS north, sqrt(east * east + north * north) AS dist
    FROM (SELECT DISTINCT city_id, x, y FROM projected_pings) JOIN projected_segments USING (city_id)
    WHERE drivable AND abs(x - x1) <= metres + 51 AND abs(y - y1) <= metres + 51
)
WHERE dist <= 50
GROUP BY ALL
