SELECT uniqueid, timestamp::DATE AS day, count(*) AS ping_count, count(DISTINCT city_id) AS city_count,
       count(DISTINCT nullif(trim(gosnum, ' '), '')) AS plate_count
FROM telemetry LEFT JOIN routes ON id = bus_id
GROUP BY ALL
HAVING city_count > 1 OR plate_count > 1
