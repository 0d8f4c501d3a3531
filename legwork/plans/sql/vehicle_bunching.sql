-- uses: single_headways, stop_headways
SELECT city_id, day, uniqueid, visit, bus_id, direction, stop_id, arrival, leader, headway_seconds, headway_median
FROM single_headways JOIN stop_headways USING (city_id, bus_id, direction, stop_id)
WHERE headway_count >= 5 AND 4 * headway_seconds < headway_median
