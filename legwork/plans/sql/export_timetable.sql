-- uses: visits_on_trips
WITH calls AS (
    SELECT *, first(day) OVER in_order AS service_day, (row_number() OVER in_order)::INT AS stop_sequence
    FROM visits_on_trips
    WHERE halted
    WINDOW in_order AS (PARTITION BY uniqueid, trip ORDER BY arrival, visit)
    QUALIFY count(DISTINCT stop_id) OVER (PARTITION BY uniqueid, trip) > 1
)
SELECT city_id, bus_id, direction, service_day, uniqueid, trip, stop_sequence, stop_id,
       printf('%02d', date_diff('hour', service_day, arrival)) || strftime(arrival, ':%M:%S') AS arrival_time,
       printf('%02d', date_diff('hour', service_day, departure)) || strftime(departure, ':%M:%S') AS departure_time
FROM calls
