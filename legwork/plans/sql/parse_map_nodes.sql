-- uses: map_elements
SELECT area, id, lon, lat
FROM map_elements
WHERE kind = 'nodes' AND type = 'node' AND id IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
QUALIFY position = max(position) OVER (PARTITION BY area, id)
