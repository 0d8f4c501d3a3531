-- uses: leg_lengths
SELECT city_id, id_from, id_to, count(*) AS leg_count, avg(time_travelled) AS time_mean,
       median(time_travelled::DOUBLE) AS time_median, avg(length_metres) AS length_mean
FROM leg_lengths
WHERE id_from IS NOT NULL AND id_to IS NOT NULL
GROUP BY ALL
