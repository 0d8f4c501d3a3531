-- uses: projected_stops
WITH RECURSIVE links AS MATERIALIZED (
    SELECT city_id, a.id, b.id AS other
    FROM projected_stops a JOIN projected_stops b USING (city_id)
    WHERE sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) <= 100
), reach AS (
    SELECT city_id, id, id AS root FROM stops
    UNION
    SELECT city_id, other, root FROM reach JOIN links USING (city_id, id)
)
SELECT city_id, id, group_id, count(*) OVER place AS stop_count, avg(lon) OVER place AS group_lon,
       avg(lat) OVER place AS group_lat
FROM stops JOIN (SELECT city_id, id, min(root) AS group_id FROM reach GROUP BY ALL) USING (city_id, id)
WINDOW place AS (PARTITION BY city_id, group_id)
