-- uses: pings_on_network
SELECT city_id, uniqueid, timestamp, bus_id, speed, direction, lon, lat FROM pings_on_network
