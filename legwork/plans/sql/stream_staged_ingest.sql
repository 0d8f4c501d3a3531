-- uses: load_staged_telemetry
SELECT * FROM load_staged_telemetry
