-- uses: map_elements
WITH seats AS (
    SELECT area, (list_filter(members, lambda m: (m ->> 'role') = 'admin_centre')[1] ->> 'ref')::BIGINT AS id
    FROM map_elements
    WHERE kind = 'boundary' AND position = 1
)
SELECT area, id, lon, lat
FROM map_elements ANTI JOIN seats USING (area, id)
WHERE kind = 'boundary' AND type = 'node' AND lon IS NOT NULL AND lat IS NOT NULL
