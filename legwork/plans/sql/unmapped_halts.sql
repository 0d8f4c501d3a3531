-- uses: matched_pings
WITH RECURSIVE standing AS (
    SELECT *, [floor(x / 25)::BIGINT, floor(y / 25)::BIGINT] AS cell FROM matched_pings
    WHERE speed = 0 AND stop_id IS NULL
), busy AS (
    SELECT city_id, cell FROM standing GROUP BY ALL HAVING count(*) >= 3
), links AS MATERIALIZED (
    SELECT city_id, a.cell, b.cell AS other
    FROM busy a JOIN busy b USING (city_id)
    WHERE abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1
), reach AS (
    SELECT city_id, cell, cell AS root FROM busy
    UNION
    SELECT city_id, other, root FROM reach JOIN links USING (city_id, cell)
)
SELECT city_id, place[1] AS cell_x, place[2] AS cell_y, count(DISTINCT cell) AS cell_count, count(*) AS ping_count,
       count(DISTINCT uniqueid) AS vehicle_count, avg(lon) AS lon, avg(lat) AS lat
FROM standing JOIN (SELECT city_id, cell, min(root) AS place FROM reach GROUP BY ALL) USING (city_id, cell)
GROUP BY city_id, place
