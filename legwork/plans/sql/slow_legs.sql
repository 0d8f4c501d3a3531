-- uses: legs_between_stops
SELECT city_id, day, uniqueid, track, bus_id, id_from, id_to, timestamp_min, time_travelled, usual_seconds
FROM legs_between_stops
WHERE path_legs >= 10 AND time_travelled > 2 * usual_seconds AND time_travelled > usual_seconds + 60
