-- uses: watched_routes
WITH days AS (
    SELECT unnest(generate_series(min(timestamp)::DATE, max(timestamp)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM telemetry
)
SELECT city_id, route_id, day, count(uniqueid) AS ping_count, count(DISTINCT uniqueid) AS vehicle_count,
       (max(upload_date)::DATE - day)::INT AS lag_days,
       CASE WHEN ping_count = 0 THEN 'missing' WHEN lag_days > 1 THEN 'late' ELSE 'ok' END AS status
FROM (SELECT * FROM watched_routes, days)
LEFT JOIN telemetry ON bus_id = route_id AND timestamp::DATE = day
GROUP BY city_id, route_id, day
