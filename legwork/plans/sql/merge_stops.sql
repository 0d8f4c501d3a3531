-- uses: build_stops
SELECT city_id, id,
       CASE WHEN city_id NOT IN (SELECT city_id FROM build_stops) THEN 'kept'
            WHEN o.lon IS NULL THEN 'added'
            WHEN n.lon IS NULL THEN 'removed'
            WHEN 2 * 6371000 * asin(sqrt(sin(radians(n.lat - o.lat) / 2) ^ 2
                 + cos(radians(n.lat)) * cos(radians(o.lat)) * sin(radians(n.lon - o.lon) / 2) ^ 2)) > 10 THEN 'moved'
            WHEN n.name IS DISTINCT FROM o.name THEN 'renamed'
            ELSE 'same' END AS change,
       if(n.lon IS NULL, o.name, n.name) AS name, coalesce(n.lon, o.lon) AS lon, coalesce(n.lat, o.lat) AS lat
FROM stops o FULL JOIN build_stops n USING (city_id, id)
