-- uses: map_elements
SELECT area, position, id, tags ->> 'name' AS name, tags ->> 'admin_level' AS admin_level,
       nullif(place, 0)::INT AS member, members[place] ->> 'type' AS type,
       (members[place] ->> 'ref')::BIGINT AS ref, members[place] ->> 'role' AS role
FROM (
    SELECT *, unnest(if(len(members) > 0, generate_series(1, len(members)), [0])) AS place
    FROM map_elements
    WHERE kind = 'boundary' AND type = 'relation'
)
