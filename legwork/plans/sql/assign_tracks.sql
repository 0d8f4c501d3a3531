-- uses: tracked_pings
SELECT city_id, day, uniqueid, timestamp, bus_id, stop_id, track FROM tracked_pings
