SELECT uniqueid, timestamp, bus_id, lon, lat, speed, upload_date, count(*) OVER instant AS copies,
       count(DISTINCT (bus_id, lon, lat)) OVER instant > 1 AS conflicting
FROM telemetry
WINDOW instant AS (PARTITION BY uniqueid, timestamp)
QUALIFY row_number() OVER (instant ORDER BY upload_date DESC, bus_id, lon, lat, speed NULLS LAST) = 1
