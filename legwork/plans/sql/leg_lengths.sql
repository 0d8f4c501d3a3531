-- uses: tracked_pings, detect_legs
WITH steps AS (
    SELECT *, sqrt((x - lag(x) OVER leg) ^ 2 + (y - lag(y) OVER leg) ^ 2) AS metres
    FROM tracked_pings
    WINDOW leg AS (PARTITION BY city_id, day, uniqueid, track, bus_id ORDER BY timestamp, lon, lat)
)
SELECT city_id, day, uniqueid, track, bus_id, id_from, id_to, time_travelled, coalesce(sum(metres), 0) AS length_metres
FROM detect_legs JOIN steps USING (city_id, day, uniqueid, track, bus_id)
GROUP BY ALL
