-- uses: stop_visits
SELECT DISTINCT city_id, bus_id, stop_id FROM stop_visits WHERE halted
