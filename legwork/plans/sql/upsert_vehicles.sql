-- uses: read_staged_pings
SELECT uniqueid, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       last(bus_id ORDER BY timestamp, bus_id) AS bus_id,
       last(gosnum ORDER BY timestamp, gosnum) FILTER (gosnum <> '') AS gosnum,
       last(bortnum ORDER BY timestamp, bortnum) FILTER (bortnum <> '') AS bortnum,
       uniqueid NOT IN (SELECT uniqueid FROM telemetry) AS is_new
FROM (SELECT * FROM telemetry UNION ALL SELECT * EXCLUDE (file_path, valid) FROM read_staged_pings WHERE valid)
GROUP BY uniqueid
