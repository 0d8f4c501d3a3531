-- uses: matched_pings
SELECT city_id, uniqueid, timestamp, bus_id, speed, direction, lon, lat, stop_id, stop_name, dist, is_stop
FROM matched_pings
