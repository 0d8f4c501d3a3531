SELECT uniqueid, timestamp, bus_id, lon, lat, count(*) OVER (PARTITION BY uniqueid) AS ping_count
FROM telemetry
QUALIFY row_number()
    OVER (PARTITION BY uniqueid ORDER BY timestamp DESC, upload_date DESC, bus_id DESC, lon DESC, lat DESC) = 1
