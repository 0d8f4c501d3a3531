-- uses: stop_visits
WITH runs AS (
    SELECT *, (day, uniqueid, row_number() OVER (PARTITION BY city_id, day, uniqueid ORDER BY visit)
                  - row_number() OVER (PARTITION BY city_id, day, uniqueid, bus_id, direction ORDER BY visit)) AS run
    FROM stop_visits
    WHERE direction IS NOT NULL
), offsets AS (
    SELECT city_id, bus_id, direction, stop_id, count(DISTINCT run) OVER (PARTITION BY bus_id, direction) AS route_runs,
           floor(epoch(min(arrival) - min(min(arrival)) OVER (PARTITION BY bus_id, direction, run))) AS seconds
    FROM runs
    GROUP BY city_id, bus_id, direction, run, stop_id
)
SELECT city_id, bus_id, direction, stop_id,
       row_number() OVER (PARTITION BY bus_id, direction ORDER BY median(seconds), stop_id)::INT AS position,
       count(*) AS run_count, median(seconds) AS offset_median
FROM offsets
GROUP BY city_id, bus_id, direction, stop_id
HAVING 4 * count(*) >= max(route_runs)
