-- uses: matched_pings
WITH marked AS (
    SELECT *,
           lag((bus_id, stop_id))
               OVER (PARTITION BY city_id, day, uniqueid ORDER BY timestamp, bus_id, stop_id NULLS LAST)
                  IS DISTINCT FROM (bus_id, stop_id) AS arrives
    FROM matched_pings
    WHERE first_tie
), numbered AS (
    SELECT *,
           count(*) FILTER (arrives)
               OVER (PARTITION BY city_id, day, uniqueid ORDER BY timestamp, bus_id, stop_id) AS visit
    FROM marked
    WHERE stop_id IS NOT NULL
)
SELECT city_id, day, uniqueid, visit::INT AS visit, bus_id, stop_id, min(direction) AS direction,
       min(timestamp) AS arrival,
       max(timestamp) AS departure, floor(epoch(max(timestamp) - min(timestamp)))::BIGINT AS dwell_seconds,
       bool_or(is_stop) AS halted
FROM numbered
GROUP BY ALL
