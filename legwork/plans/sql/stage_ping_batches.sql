-- uses: readable_ping_responses, parse_ping_responses
WITH staged AS (
    SELECT city, route_id, day, fetch_id, count(*) FILTER (valid) AS row_count,
           count(*) FILTER (NOT valid) AS rejected_count
    FROM readable_ping_responses LEFT JOIN parse_ping_responses USING (fetch_id)
    WHERE is_latest
    GROUP BY ALL
)
SELECT city, route_id, day,
       format('telemetry_{0}/{1}_{2}_{0}.csv', strftime(day, '%Y_%m_%d'), city, route_id) AS label,
       if(fetch_id IS NULL, 'failed', 'staged') AS status, fetch_id, row_count, rejected_count
FROM (SELECT DISTINCT city, route_id, day FROM ping_responses) LEFT JOIN staged USING (city, route_id, day)
