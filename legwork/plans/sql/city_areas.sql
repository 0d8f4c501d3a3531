-- The name under which each city's map is requested.
SELECT id AS city_id, upper(name[1]) || name[2:] AS area FROM cities
