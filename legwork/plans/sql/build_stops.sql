-- uses: flatten_stop_tags, city_areas
SELECT id, lat, lon,
       (32600 + least(60, greatest(1, floor((avg(lon) OVER (PARTITION BY city_id) + 186) / 6))))::INT AS utm,
       name, city_id
FROM (
    SELECT * FROM flatten_stop_tags
    WHERE id IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
    QUALIFY position = max(position) OVER (PARTITION BY area, id)
) JOIN city_areas USING (area)
