-- uses: projected_pings, roads_in_reach, stops_in_reach
SELECT * FROM projected_pings
SEMI JOIN (SELECT city_id, x, y FROM roads_in_reach UNION SELECT city_id, x, y FROM stops_in_reach)
    USING (city_id, x, y)
