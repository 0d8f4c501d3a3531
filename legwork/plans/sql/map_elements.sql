-- The elements of the current map responses.
-- uses: audit_map_responses
SELECT area, kind, position, item ->> 'type' AS type, try_cast(item ->> 'id' AS BIGINT) AS id,
       try_cast(item ->> 'lon' AS DOUBLE) AS lon, try_cast(item ->> 'lat' AS DOUBLE) AS lat,
       json_extract(item, 'tags') AS tags,
       try_cast(json_extract(item, 'nodes') AS BIGINT[]) AS nodes, json_extract(item, '$.members[*]') AS members
FROM (
    SELECT area, kind, generate_subscripts(items, 1)::INT AS position, unnest(items) AS item
    FROM (
        SELECT area, kind, json_extract(if(json_valid(body), body, NULL), '$.elements[*]') AS items
        FROM map_responses
        WHERE fetch_id IN (SELECT fetch_id FROM audit_map_responses WHERE status = 'current')
    )
)
