-- uses: single_headways
SELECT city_id, bus_id, direction, stop_id, count(*) AS headway_count, avg(headway_seconds) AS headway_mean,
       median(headway_seconds::DOUBLE) AS headway_median, max(headway_seconds) AS headway_max,
       sum(headway_seconds ^ 2) / nullif(2 * sum(headway_seconds), 0) AS expected_wait
FROM single_headways
GROUP BY ALL
