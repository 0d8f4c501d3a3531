-- uses: road_vertices
SELECT city_id, id, name, highway,
       'LINESTRING (' || string_agg(regexp_replace(printf('%.7f %.7f', lon, lat), '(\.\d+?)0+\b', '\1', 'g'),
                                    ',' ORDER BY vertex)
           || ')' AS wkt
FROM road_vertices
GROUP BY ALL
HAVING count(*) >= 2
