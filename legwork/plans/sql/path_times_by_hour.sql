-- uses: legs_between_stops
SELECT city_id, id_from, id_to, isodow(timestamp_min) >= 6 AS weekend, hour(timestamp_min)::INT AS hour,
       count(*) AS leg_count,
       median(time_travelled::DOUBLE) AS time_median, quantile_cont(time_travelled::DOUBLE, 0.9) AS time_p90,
       median(time_travelled::DOUBLE) / nullif(max(usual_seconds), 0) AS delay_ratio
FROM legs_between_stops
GROUP BY ALL
