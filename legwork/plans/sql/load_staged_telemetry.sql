-- uses: read_staged_pings
WITH fresh AS (
    SELECT * EXCLUDE (file_path, valid), timestamp::DATE AS day FROM read_staged_pings WHERE valid
)
SELECT * FROM fresh
UNION ALL
SELECT *, timestamp::DATE FROM telemetry WHERE timestamp::DATE NOT IN (SELECT day FROM fresh)
