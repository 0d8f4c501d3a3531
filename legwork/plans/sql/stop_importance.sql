-- uses: aggregate_paths
WITH RECURSIVE links AS (
    SELECT city_id, id_from, id_to, leg_count / sum(leg_count) OVER (PARTITION BY city_id, id_from) AS share
    FROM aggregate_paths WHERE id_from <> id_to
), nodes AS (
    SELECT *, count(*) OVER (PARTITION BY city_id) AS n
    FROM (SELECT city_id, id_from AS stop_id FROM links UNION SELECT city_id, id_to FROM links)
), transitions AS MATERIALIZED (
    SELECT a.city_id, a.stop_id, b.stop_id AS next_id, a.n,
           if(count(share) OVER (PARTITION BY a.city_id, a.stop_id) = 0, 1 / a.n, coalesce(share, 0)) AS passed
    FROM nodes a
    JOIN nodes b ON b.city_id = a.city_id
    LEFT JOIN links l ON l.city_id = a.city_id AND l.id_from = a.stop_id AND l.id_to = b.stop_id
), scores AS (
    SELECT city_id, stop_id, 1 / n AS score, 0 AS iteration FROM nodes
    UNION ALL
    SELECT city_id, next_id, 0.15 / n + 0.85 * sum(score * passed), iteration + 1
    FROM scores JOIN transitions USING (city_id, stop_id)
    WHERE iteration < 20
    GROUP BY city_id, next_id, n, iteration
)
SELECT city_id, stop_id, score FROM scores WHERE iteration = 20
