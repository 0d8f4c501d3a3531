-- uses: aggregate_paths
WITH RECURSIVE links AS (
    SELECT * FROM aggregate_paths WHERE id_from <> id_to
), hubs AS (
    SELECT city_id, first(id_from ORDER BY legs DESC, id_from) AS hub_id
    FROM (SELECT city_id, id_from, sum(leg_count) AS legs FROM links GROUP BY ALL)
    GROUP BY city_id
), best(city_id, stop_id, seconds, hops) USING KEY (city_id, stop_id) AS (
    SELECT city_id, hub_id, 0::DOUBLE, 0 FROM hubs
    UNION ALL
    SELECT l.city_id, l.id_to, min(b.seconds + l.time_median), min(b.hops) + 1
    FROM best b
    JOIN links l ON l.city_id = b.city_id AND l.id_from = b.stop_id
    LEFT JOIN recurring.best known ON known.city_id = l.city_id AND known.stop_id = l.id_to
    WHERE b.seconds + l.time_median < coalesce(known.seconds, 'inf')
    GROUP BY l.city_id, l.id_to
)
SELECT city_id, stop_id, hub_id, seconds, hops FROM best JOIN hubs USING (city_id)
