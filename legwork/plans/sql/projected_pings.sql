-- All columns of the pings of cities with stops, and their metres where they have any.
-- uses: city_zones, projected_positions
SELECT t.*, timestamp::DATE AS day, city_id, 32600 + zone AS utm, x, y
FROM telemetry t JOIN routes ON id = bus_id JOIN city_zones USING (city_id)
LEFT JOIN projected_positions USING (city_id, lon, lat)
