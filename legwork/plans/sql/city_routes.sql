SELECT c.id AS city_id, c.name AS city, r.id AS route_id, r.name AS route_name, r.type AS route_type
FROM routes r JOIN cities c ON c.id = r.city_id
