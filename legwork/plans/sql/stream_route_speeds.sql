SELECT bus_id, time_bucket(INTERVAL 5 MINUTE, timestamp) - to_minutes(back) AS window_start, count(*) AS ping_count,
       count(*) FILTER (speed <= 15) AS slow_count, avg(speed) AS speed_mean
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM telemetry)
GROUP BY ALL
