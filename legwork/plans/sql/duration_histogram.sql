-- uses: detect_legs
WITH short AS (
    SELECT * FROM detect_legs WHERE time_travelled < 400
), ranges AS (
    SELECT city_id, day, if(min(time_travelled) = max(time_travelled), 0.5, 0) AS pad,
           min(time_travelled) - pad AS lo, (max(time_travelled) + pad - lo) * 0.1 AS width
    FROM short GROUP BY city_id, day
)
SELECT city_id, day, bin::INT AS bin, (lo + (bin - 1) * width)::DOUBLE AS bin_start,
       (lo + bin * width)::DOUBLE AS bin_end,
       count(*)
           FILTER (time_travelled >= lo + (bin - 1) * width AND (bin = 10 OR time_travelled < lo + bin * width))
               AS leg_count
FROM (SELECT *, unnest(range(1, 11)) AS bin FROM ranges) JOIN short USING (city_id, day)
GROUP BY ALL
