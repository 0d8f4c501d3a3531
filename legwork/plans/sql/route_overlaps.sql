-- uses: served_stops
WITH lists AS (SELECT city_id, bus_id, list(stop_id) AS stop_ids FROM served_stops GROUP BY ALL)
SELECT city_id, a.bus_id AS route_a, b.bus_id AS route_b, len(list_intersect(a.stop_ids, b.stop_ids)) AS shared_stops,
       shared_stops / len(list_distinct(a.stop_ids || b.stop_ids)) AS overlap
FROM lists a JOIN lists b USING (city_id)
WHERE a.bus_id < b.bus_id AND shared_stops > 0
