-- uses: pending_batches, stream_response_ingest, read_staged_pings
WITH fresh AS (
    SELECT * EXCLUDE (file_path, valid) FROM read_staged_pings WHERE valid
    UNION ALL
    SELECT * EXCLUDE (city, route_id, day, fetch_id, position)
    FROM stream_response_ingest SEMI JOIN pending_batches USING (city, route_id, day)
)
SELECT *, timestamp::DATE AS day FROM fresh
UNION ALL
SELECT *, timestamp::DATE FROM telemetry WHERE timestamp::DATE NOT IN (SELECT timestamp::DATE FROM fresh)
