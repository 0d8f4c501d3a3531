-- uses: read_staged_pings
SELECT day, staged_pings, (SELECT count(*) FROM telemetry WHERE timestamp::DATE = day) AS stored_pings,
       staged_pings < (SELECT count(*) FROM telemetry WHERE timestamp::DATE = day) AS shrinks
FROM (SELECT timestamp::DATE AS day, count(*) AS staged_pings FROM read_staged_pings WHERE valid GROUP BY ALL)
