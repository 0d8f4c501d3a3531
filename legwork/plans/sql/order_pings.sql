SELECT row_number() OVER (ORDER BY uniqueid, timestamp, bus_id, lon, lat) AS position, uniqueid, timestamp, bus_id,
       lon, lat
FROM telemetry
