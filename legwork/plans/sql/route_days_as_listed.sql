-- uses: route_history
SELECT bus_id, day, ping_count, valid_from, valid_to, name, type, city_id
FROM (SELECT bus_id, timestamp::DATE AS day, count(*) AS ping_count FROM telemetry GROUP BY ALL)
LEFT JOIN route_history ON id = bus_id AND day >= valid_from AND day < coalesce(valid_to, DATE '9999-12-31')
