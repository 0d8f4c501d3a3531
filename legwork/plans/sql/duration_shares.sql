-- uses: detect_legs
SELECT city_id, day, time_travelled, count(*) AS leg_count,
       count(*) / sum(count(*)) OVER (PARTITION BY city_id, day) AS share
FROM detect_legs
GROUP BY city_id, day, time_travelled
