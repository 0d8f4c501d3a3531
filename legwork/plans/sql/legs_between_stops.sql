-- The legs between two different stops, each with the size and the median time of its path.
-- uses: detect_legs
SELECT *, count(*) OVER same_path AS path_legs, median(time_travelled::DOUBLE) OVER same_path AS usual_seconds
FROM detect_legs
WHERE id_from <> id_to
WINDOW same_path AS (PARTITION BY city_id, id_from, id_to)
