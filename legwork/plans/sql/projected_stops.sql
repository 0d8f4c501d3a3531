-- uses: projected_positions
SELECT * FROM stops JOIN projected_positions USING (city_id, lon, lat)
