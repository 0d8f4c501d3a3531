-- The visits that follow another vehicle of their route and direction.
-- uses: stop_visits
SELECT *, lag(uniqueid) OVER queue AS leader, floor(epoch(arrival - lag(arrival) OVER queue))::BIGINT AS headway_seconds
FROM stop_visits
WHERE direction IS NOT NULL
WINDOW queue AS (PARTITION BY city_id, bus_id, direction, stop_id, day ORDER BY arrival, uniqueid, visit)
QUALIFY leader <> uniqueid
