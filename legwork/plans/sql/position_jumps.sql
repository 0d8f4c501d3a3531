WITH steps AS (
    SELECT *, lag(timestamp) OVER history AS previous_timestamp, lag(lon) OVER history AS lon0,
           lag(lat) OVER history AS lat0
    FROM (SELECT DISTINCT uniqueid, timestamp, lon, lat FROM telemetry WHERE abs(lon) <= 180 AND abs(lat) <= 90)
    WINDOW history AS (PARTITION BY uniqueid ORDER BY timestamp, lon, lat)
)
SELECT uniqueid, timestamp, lon, lat, previous_timestamp,
       floor(epoch(timestamp - previous_timestamp))::BIGINT AS seconds,
       2 * 6371000 * asin(least(1, sqrt(sin(radians(lat - lat0) / 2) ^ 2
           + cos(radians(lat)) * cos(radians(lat0)) * sin(radians(lon - lon0) / 2) ^ 2))) AS metres
FROM steps
WHERE metres > 500 AND metres > 50 * seconds
