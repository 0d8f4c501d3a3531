-- uses: readable_ping_responses, parse_ping_responses
SELECT r.city, r.route_id, r.day, p.* EXCLUDE (valid)
FROM readable_ping_responses r JOIN parse_ping_responses p ON p.fetch_id = r.fetch_id
WHERE is_latest AND valid
