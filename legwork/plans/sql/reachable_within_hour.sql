-- Every arrival that any chain of rides leads to, and then the earliest.
-- uses: calls_at_places
WITH RECURSIVE runs AS (
    SELECT *, row_number() OVER (PARTITION BY city_id, day, uniqueid ORDER BY visit)
              - row_number() OVER (PARTITION BY city_id, day, uniqueid, bus_id ORDER BY visit) AS run
    FROM calls_at_places
), single_rides AS MATERIALIZED (
    SELECT city_id, day, a.place, a.departure, b.place AS target, b.arrival
    FROM runs a JOIN runs b USING (city_id, day, uniqueid, bus_id, run)
    WHERE b.visit > a.visit AND b.arrival <= a.departure + INTERVAL 1 HOUR
), journeys AS (
    SELECT city_id, day, place AS origin, date_trunc('hour', departure) AS hour_start, place,
           hour_start - INTERVAL 60 SECONDS AS reached, 0 AS rides
    FROM calls_at_places
    UNION
    SELECT city_id, day, origin, hour_start, target, arrival, rides + 1
    FROM journeys JOIN single_rides USING (city_id, day, place)
    WHERE departure >= reached + INTERVAL 60 SECONDS AND arrival <= hour_start + INTERVAL 1 HOUR
)
SELECT city_id, origin, hour_start, place AS destination, min(reached) AS arrival,
       first(rides ORDER BY reached, rides) AS rides
FROM journeys
WHERE place <> origin
GROUP BY city_id, origin, hour_start, place
