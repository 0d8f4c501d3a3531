-- The known nodes of each city's ways, in order.
-- uses: parse_map_ways, parse_map_nodes, city_areas
SELECT city_id, w.id, coalesce(name, ref, destination_ref) AS name, highway, lon, lat,
       row_number() OVER (PARTITION BY city_id, w.id ORDER BY place)::INT AS vertex
FROM (
    SELECT *, generate_subscripts(string_split(node_ids, ','), 1) AS place,
           unnest(string_split(node_ids, ',')) AS node_id
    FROM parse_map_ways
) w
JOIN parse_map_nodes n ON n.area = w.area AND n.id = try_cast(node_id AS BIGINT)
JOIN city_areas a ON a.area = w.area
