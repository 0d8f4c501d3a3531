-- Every arrival against every departure at its place on its day.
-- uses: calls_at_places
SELECT city_id, place AS group_id, from_route, to_route, count(*) AS arrival_count, count(wait) AS connected_count,
       avg(wait) AS wait_mean, median(wait) AS wait_median
FROM (
    SELECT city_id, place, day, a.uniqueid, a.visit, a.bus_id AS from_route, b.bus_id AS to_route,
           min(floor(epoch(b.departure - a.arrival)))
               FILTER (b.departure >= a.arrival + INTERVAL 60 SECONDS AND b.uniqueid <> a.uniqueid) AS wait
    FROM calls_at_places a JOIN calls_at_places b USING (city_id, place, day)
    WHERE a.bus_id <> b.bus_id
    GROUP BY ALL
)
GROUP BY ALL
