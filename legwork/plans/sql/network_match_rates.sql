-- uses: matched_pings
WITH kept AS (
    SELECT bus_id, day, count(*) AS clipped, count(stop_id) AS matched, count(*) FILTER (is_stop) AS slow
    FROM matched_pings WHERE first_tie GROUP BY ALL
)
SELECT city_id, bus_id, day, ping_count, coalesce(clipped, 0) AS on_network, coalesce(matched, 0) AS near_stop,
       coalesce(slow, 0) AS stopping, on_network / ping_count AS on_network_share
FROM (
    SELECT city_id, bus_id, timestamp::DATE AS day, count(*) AS ping_count FROM telemetry
    JOIN routes ON id = bus_id GROUP BY ALL
)
LEFT JOIN kept USING (bus_id, day)
