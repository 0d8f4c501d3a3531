-- uses: tracked_pings
SELECT city_id, day, uniqueid, track, bus_id, avg(speed) AS speed_mean, median(speed::DOUBLE) AS speed_median,
       min(timestamp) AS timestamp_min, max(timestamp) AS timestamp_max,
       lag(max(stop_id)) OVER (PARTITION BY city_id, day, uniqueid ORDER BY track, bus_id) AS id_from,
       max(stop_id) AS id_to,
       floor(epoch(timestamp_max - timestamp_min))::BIGINT AS time_travelled
FROM tracked_pings
GROUP BY city_id, day, uniqueid, track, bus_id
