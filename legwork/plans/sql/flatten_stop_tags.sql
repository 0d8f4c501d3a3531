-- uses: map_elements
SELECT area, position, id, lat, lon, tags ->> 'name' AS name, tags ->> 'name:en' AS name_en,
       tags ->> 'shelter' AS shelter,
       tags ->> 'wheelchair' AS wheelchair, tags ->> 'id' AS id_tag
FROM map_elements
WHERE kind = 'stops' AND type = 'node' AND (tags ->> 'highway') = 'bus_stop'
