SELECT (3 - grouping(city_id) - grouping(route_type) - grouping(day))::INT AS level, city_id, route_type, day,
       count(*) AS ping_count, count(DISTINCT uniqueid) AS vehicle_count, count(DISTINCT bus_id) AS route_count,
       avg(speed) AS speed_mean
FROM (
    SELECT *, coalesce(type, 'unknown') AS route_type, timestamp::DATE AS day FROM telemetry JOIN routes ON id = bus_id
)
GROUP BY ROLLUP (city_id, route_type, day)
HAVING count(*) > 0
