SELECT bus_id, slot::DATE AS day, max(vehicles) AS peak_vehicles,
       first(slot ORDER BY vehicles DESC, slot) AS peak_start, sum(vehicles) / 6 AS vehicle_hours
FROM (
    SELECT bus_id, time_bucket(INTERVAL 10 MINUTE, timestamp) AS slot, count(DISTINCT uniqueid) AS vehicles
    FROM telemetry
    GROUP BY ALL
)
GROUP BY ALL
