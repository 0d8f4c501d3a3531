WITH marked AS (
    SELECT *, coalesce(lag(bus_id) OVER history <> bus_id OR lag(direction) OVER history <> direction
                       OR epoch(timestamp - lag(timestamp) OVER history) > 600, true) AS starts
    FROM telemetry
    WHERE direction IS NOT NULL
    WINDOW history AS (PARTITION BY uniqueid ORDER BY timestamp, bus_id, direction)
)
SELECT uniqueid, trip, bus_id, direction, min(timestamp) AS started, max(timestamp) AS ended,
       floor(epoch(max(timestamp) - min(timestamp)))::BIGINT AS seconds, count(*) AS ping_count,
       avg(speed) AS speed_mean
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY uniqueid ORDER BY timestamp, bus_id, direction) AS trip
    FROM marked
)
GROUP BY ALL
