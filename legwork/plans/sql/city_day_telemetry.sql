-- uses: watched_routes
SELECT city_id, city, route_name, route_type, t.*
FROM telemetry t JOIN watched_routes ON route_id = bus_id
WHERE timestamp::DATE = DATE '2024-03-01'
