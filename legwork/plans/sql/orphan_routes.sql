SELECT bus_id, count(*) AS ping_count, count(DISTINCT uniqueid) AS vehicle_count, min(timestamp) AS first_seen,
       max(timestamp) AS last_seen, count(*) / (SELECT count(*) FROM telemetry) AS share
FROM telemetry
WHERE bus_id NOT IN (SELECT id FROM routes)
GROUP BY bus_id
