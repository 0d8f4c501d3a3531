-- The responses whose body is a JSON array; `is_latest` marks the one that counts for its batch.
SELECT *, row_number() OVER (PARTITION BY city, route_id, day ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS is_latest
FROM ping_responses
WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END
