WITH steps AS (
    SELECT uniqueid, timestamp::DATE AS day, probeg, floor(epoch(timestamp - lag(timestamp) OVER trace)) AS seconds,
           2 * 6371000 * asin(sqrt(sin(radians(lat - lag(lat) OVER trace) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(lag(lat) OVER trace))
                 * sin(radians(lon - lag(lon) OVER trace) / 2) ^ 2)) AS metres
    FROM telemetry
    WHERE abs(lon) <= 180 AND abs(lat) <= 90
    WINDOW trace AS (PARTITION BY uniqueid, timestamp::DATE ORDER BY timestamp, lon, lat)
)
SELECT uniqueid, day, coalesce(sum(metres) FILTER (metres <= greatest(500, 50 * seconds)), 0) / 1000 AS gps_km,
       max(probeg)::BIGINT - min(probeg) AS odometer_km,
       count(*) FILTER (metres > greatest(500, 50 * seconds)) AS jump_count
FROM steps
GROUP BY ALL
