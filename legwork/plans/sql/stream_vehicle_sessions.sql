WITH gaps AS (
    SELECT uniqueid, timestamp, epoch(timestamp - lag(timestamp) OVER (PARTITION BY uniqueid ORDER BY timestamp)) AS gap
    FROM telemetry
)
SELECT uniqueid, min(timestamp) AS started, max(timestamp) AS ended, count(*) AS ping_count
FROM (SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY uniqueid ORDER BY timestamp) AS spell FROM gaps)
GROUP BY uniqueid, spell
