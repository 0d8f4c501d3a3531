-- Every move against every stop of its city.
-- uses: pings_on_network, projected_stops
WITH steps AS (
    SELECT city_id, day, uniqueid, (row_number() OVER trace)::INT AS position, x AS x1, y AS y1,
           lead(x) OVER trace - x AS dx, lead(y) OVER trace - y AS dy, epoch(timestamp - day) AS leaves,
           epoch(lead(timestamp) OVER trace - timestamp) AS lasts
    FROM (SELECT DISTINCT city_id, day, uniqueid, timestamp, lon, lat, x, y FROM pings_on_network)
    WINDOW trace AS (PARTITION BY city_id, day, uniqueid ORDER BY timestamp, lon, lat)
), approaches AS (
    SELECT city_id, day, uniqueid, id AS stop_id, position,
           if(dx = 0 AND dy = 0, 0, least(1, greatest(0, ((x - x1) * dx + (y - y1) * dy) / (dx * dx + dy * dy)))) AS t,
           sqrt((x - x1 - t * dx) ^ 2 + (y - y1 - t * dy) ^ 2) AS dist, leaves + t * lasts AS passed_second,
           least(sqrt((x - x1) ^ 2 + (y - y1) ^ 2), sqrt((x - x1 - dx) ^ 2 + (y - y1 - dy) ^ 2)) <= 50 AS seen
    FROM steps JOIN projected_stops USING (city_id)
    WHERE lasts > 0 AND lasts <= 300 AND sqrt(dx * dx + dy * dy) / lasts <= 50 AND dist <= 50
), numbered AS (
    SELECT *, position - row_number() OVER (PARTITION BY city_id, day, uniqueid, stop_id ORDER BY position) AS passage
    FROM approaches
)
SELECT city_id, day, uniqueid, stop_id, min(position) AS position,
       arg_min(passed_second, position) FILTER (dist <= closest + 0.001) AS passed_second, bool_or(seen) AS seen
FROM (SELECT *, min(dist) OVER (PARTITION BY city_id, day, uniqueid, stop_id, passage) AS closest FROM numbered)
GROUP BY city_id, day, uniqueid, stop_id, passage
