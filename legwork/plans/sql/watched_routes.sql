-- The routes of the cities on the watch list.
-- uses: city_routes
SELECT * FROM city_routes SEMI JOIN watch_list USING (city)
