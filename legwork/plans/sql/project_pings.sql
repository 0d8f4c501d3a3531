-- uses: projected_pings
SELECT city_id, utm, uniqueid, timestamp, bus_id, lon, lat, x, y FROM projected_pings
