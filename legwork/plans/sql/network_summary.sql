-- uses: city_zones, road_segments, projected_segments
SELECT city_id, stop_count, 32600 + zone AS utm,
       (SELECT count(DISTINCT id) FROM road_segments r WHERE r.city_id = z.city_id) AS road_count,
       coalesce(sum(metres), 0) AS road_metres, coalesce(sum(metres) FILTER (drivable), 0) AS drivable_metres
FROM city_zones z LEFT JOIN projected_segments USING (city_id)
GROUP BY z.city_id, stop_count, zone
