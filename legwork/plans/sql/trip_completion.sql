-- Every chain of visits that rises along the course, and then the longest.
-- uses: visits_on_trips, route_stop_sequences, stop_groups
WITH RECURSIVE places AS (
    SELECT city_id, id AS stop_id, group_id AS place FROM stop_groups
), courses AS (
    SELECT city_id, bus_id, direction, place,
           (row_number() OVER (PARTITION BY bus_id, direction ORDER BY min(position)))::INT AS step
    FROM route_stop_sequences JOIN places USING (city_id, stop_id)
    GROUP BY city_id, bus_id, direction, place
), visited AS MATERIALIZED (
    SELECT uniqueid, trip, place, step, row_number() OVER (PARTITION BY uniqueid, trip ORDER BY arrival, visit) AS turn
    FROM visits_on_trips JOIN places USING (city_id, stop_id) LEFT JOIN courses USING (bus_id, direction, place)
), chains AS (
    SELECT uniqueid, trip, 0::BIGINT AS turn, 0 AS step, 0 AS length FROM route_trips
    UNION
    SELECT uniqueid, trip, v.turn, v.step, length + 1
    FROM chains c JOIN visited v USING (uniqueid, trip)
    WHERE v.turn > c.turn AND v.step > c.step
)
SELECT city_id, bus_id, direction, uniqueid, trip, course_places, followed, followed / course_places AS completion,
       min(step) - 1 AS missed_start, course_places - max(step) AS missed_end,
       (count(DISTINCT place) FILTER (step IS NULL))::INT AS extra_places
FROM route_trips
JOIN (SELECT city_id, bus_id, direction, max(step) AS course_places FROM courses GROUP BY ALL) USING (bus_id, direction)
JOIN (SELECT uniqueid, trip, max(length) AS followed FROM chains GROUP BY ALL) USING (uniqueid, trip)
LEFT JOIN visited USING (uniqueid, trip)
GROUP BY city_id, bus_id, direction, uniqueid, trip, course_places, followed
