-- uses: tracked_pings
SELECT city_id, day, uniqueid, track, bus_id, count(*) AS point_count,
       string_agg(printf('%.6f %.6f', lon, lat), ',' ORDER BY timestamp, lon, lat) AS points,
       max(stop_name) AS name_to, min(dist) AS dist
FROM tracked_pings
GROUP BY ALL
