-- uses: map_elements
SELECT area, id, if(nodes = [], '', array_to_string(nodes, ',')) AS node_ids, tags ->> 'name' AS name,
       tags ->> 'ref' AS ref,
       tags ->> 'highway' AS highway, tags ->> 'destination:ref' AS destination_ref
FROM map_elements
WHERE kind = 'ways' AND type = 'way' AND id IS NOT NULL AND highway IS NOT NULL
QUALIFY position = max(position) OVER (PARTITION BY area, id)
