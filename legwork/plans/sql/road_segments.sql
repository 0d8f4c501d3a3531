WITH lines AS (
    SELECT *, list_transform(string_split(regexp_extract(wkt, '^\s*LINESTRING\s*\((.*)\)\s*$', 1), ','),
                             lambda vertex: try_cast(regexp_split_to_array(trim(vertex), '\s+') AS DOUBLE[])) AS v
    FROM roads
)
SELECT city_id, id, segment::INT AS segment, highway,
       coalesce(regexp_matches(highway, 'ary|trunk|residential|living_street'), false) AS drivable,
       v[segment][1] AS lon1, v[segment][2] AS lat1, v[segment + 1][1] AS lon2, v[segment + 1][2] AS lat2
FROM (
    SELECT *, unnest(range(1, len(v))) AS segment
    FROM lines
    WHERE len(list_filter(v, lambda vertex: len(vertex) <> 2 OR list_count(vertex) <> 2)) = 0
)
