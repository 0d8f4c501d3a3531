-- uses: city_areas
SELECT fetch_id, area, kind,
       CASE WHEN element_count IS NULL THEN 'invalid'
            WHEN row_number()
                OVER (PARTITION BY area, kind ORDER BY element_count IS NULL, fetched_at DESC, fetch_id DESC) = 1
                THEN 'current'
            ELSE 'superseded' END AS status,
       element_count, area IN (SELECT area FROM city_areas) AS known_area
FROM (
    SELECT *, if(json_valid(body), body, NULL) AS document,
           if(json_type(document, '$.elements') = 'ARRAY', json_array_length(document, '$.elements'), NULL)::INT
               AS element_count
    FROM map_responses
)
