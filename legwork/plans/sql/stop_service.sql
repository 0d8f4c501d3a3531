-- uses: stop_visits
SELECT s.city_id, s.id AS stop_id, name, count(visit) AS visit_count, count(*) FILTER (halted) AS halted_count,
       count(DISTINCT bus_id) AS route_count, count(DISTINCT day) AS day_count,
       median(dwell_seconds::DOUBLE) FILTER (halted) AS dwell_median
FROM stops s LEFT JOIN stop_visits v ON v.city_id = s.city_id AND v.stop_id = s.id
GROUP BY s.city_id, s.id, name
