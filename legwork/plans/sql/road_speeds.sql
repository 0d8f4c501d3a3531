-- uses: projected_pings, roads_in_reach
WITH winners AS (
    SELECT city_id, x, y, min(road_id) AS road_id
    FROM (SELECT * FROM roads_in_reach QUALIFY dist <= min(dist) OVER (PARTITION BY city_id, x, y) + 0.001)
    GROUP BY ALL
)
SELECT city_id, road_id, count(*) AS ping_count, count(DISTINCT bus_id) AS route_count, avg(speed) AS speed_mean,
       median(speed::DOUBLE) AS speed_median
FROM projected_pings JOIN winners USING (city_id, x, y)
GROUP BY ALL
