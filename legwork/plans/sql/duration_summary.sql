-- uses: detect_legs
SELECT city_id, day, count(*) AS leg_count, quantile_cont(time_travelled::DOUBLE, 0.98) AS p98,
       avg((time_travelled = 0)::INT) AS zero_share, avg((id_from IS NULL OR id_to IS NULL)::INT) AS open_share
FROM detect_legs
GROUP BY ALL
