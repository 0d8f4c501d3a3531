SELECT 'telemetry' AS table_name, timestamp::DATE AS day, count(*) AS row_count,
       count(DISTINCT uniqueid) AS distinct_ids
FROM telemetry GROUP BY ALL
UNION ALL SELECT 'cities', NULL, count(*), count(DISTINCT id) FROM cities
UNION ALL SELECT 'routes', NULL, count(*), count(DISTINCT id) FROM routes
