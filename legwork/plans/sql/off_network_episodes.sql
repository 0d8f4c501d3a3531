-- uses: projected_pings, pings_on_network
WITH instants AS (
    SELECT *, row_number() OVER (PARTITION BY city_id, day, uniqueid ORDER BY timestamp) AS place
    FROM (SELECT DISTINCT city_id, day, uniqueid, timestamp FROM projected_pings)
), off_network AS (
    SELECT *, place - row_number() OVER (PARTITION BY city_id, day, uniqueid ORDER BY timestamp) AS episode
    FROM instants ANTI JOIN pings_on_network USING (city_id, uniqueid, timestamp)
)
SELECT city_id, day, uniqueid, min(timestamp) AS started, max(timestamp) AS ended, count(*) AS instants,
       floor(epoch(ended - started))::BIGINT AS seconds
FROM off_network
GROUP BY city_id, day, uniqueid, episode
HAVING count(*) >= 3
