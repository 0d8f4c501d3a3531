-- uses: watched_routes
WITH span AS (
    SELECT coalesce(max(timestamp)::DATE, DATE '2024-02-29') AS first_day, DATE '2024-03-06' AS last_day FROM telemetry
)
SELECT city, route_id, day,
       format('telemetry_{0}/{1}_{2}_{0}.csv', strftime(day, '%Y_%m_%d'), city, route_id) AS file_path
FROM watched_routes, (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM span)
