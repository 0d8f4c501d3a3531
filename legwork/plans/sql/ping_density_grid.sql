-- uses: projected_pings
SELECT city_id, floor(x / 250)::BIGINT AS cell_x, floor(y / 250)::BIGINT AS cell_y, count(*) AS ping_count,
       count(DISTINCT uniqueid) AS vehicle_count, count(*) FILTER (speed <= 15) AS slow_count, avg(speed) AS speed_mean
FROM projected_pings
WHERE x IS NOT NULL
GROUP BY ALL
