-- uses: served_stops
WITH RECURSIVE hubs AS (
    SELECT city_id, first(stop_id ORDER BY routes DESC, stop_id) AS hub_id
    FROM (SELECT city_id, stop_id, count(*) AS routes FROM served_stops GROUP BY ALL)
    GROUP BY city_id
), reached(city_id, stop_id, rides) USING KEY (city_id, stop_id) AS (
    SELECT city_id, hub_id, 0 FROM hubs
    UNION ALL
    SELECT DISTINCT b.city_id, b.stop_id, r.rides + 1
    FROM reached r
    JOIN served_stops a ON a.city_id = r.city_id AND a.stop_id = r.stop_id
    JOIN served_stops b ON b.bus_id = a.bus_id
    ANTI JOIN recurring.reached known ON known.city_id = b.city_id AND known.stop_id = b.stop_id
)
SELECT DISTINCT city_id, stop_id, hub_id, rides FROM served_stops JOIN hubs USING (city_id)
LEFT JOIN reached USING (city_id, stop_id)
