-- uses: projected_pings, projected_stops
WITH slow AS (
    SELECT row_number() OVER () AS ping, * FROM projected_pings WHERE speed <= 15
), matches AS (
    SELECT p.*, s.id AS stop_id, sqrt((p.x - s.x) ^ 2 + (p.y - s.y) ^ 2) AS dist
    FROM slow p JOIN projected_stops s USING (city_id)
    WHERE dist <= 50
    QUALIFY rank() OVER (PARTITION BY ping ORDER BY dist) = 1
)
SELECT city_id, stop_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS ping_count,
       count(DISTINCT uniqueid) AS vehicle_count, max(timestamp) AS last_seen
FROM matches
GROUP BY ALL
