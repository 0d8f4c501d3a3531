-- Each visit with the first trip of its vehicle, route and direction that holds its arrival.
-- uses: stop_visits, route_trips
SELECT v.*, min(trip) AS trip
FROM stop_visits v JOIN route_trips USING (uniqueid, bus_id, direction)
WHERE arrival BETWEEN started AND ended
GROUP BY ALL
