-- The pings on the network with their nearest stops. `first_tie` marks one row of each ping.
-- uses: pings_on_network, stops_in_reach
SELECT *, coalesce(stop_id IS NOT NULL AND speed <= 15, false) AS is_stop,
       stop_id IS NOT DISTINCT FROM min(stop_id) OVER (PARTITION BY city_id, x, y) AS first_tie
FROM pings_on_network LEFT JOIN stops_in_reach USING (city_id, x, y)
