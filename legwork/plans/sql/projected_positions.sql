-- The metres of every position of a ping, stop or road, with the published WGS84 coefficients of Krüger's series.
-- uses: city_zones, road_segments
WITH positions AS (
    SELECT city_id, lon, lat FROM telemetry JOIN routes ON id = bus_id
    UNION SELECT city_id, lon, lat FROM stops
    UNION SELECT city_id, lon1, lat1 FROM road_segments
    UNION SELECT city_id, lon2, lat2 FROM road_segments
), on_sphere AS (
    SELECT city_id, lon, lat, radians(lon - (6 * zone - 183)) AS turn,
           asinh(tan(radians(lat))) - 0.08181919084262149e0 * atanh(0.08181919084262149e0 * sin(radians(lat))) AS psi,
           atan2(sinh(psi), cos(turn)) AS xi, atanh(sin(turn) / cosh(psi)) AS eta,
           [8.377318206244698e-4, 7.608527773572307e-7, 1.197645503329453e-9, 2.429170607201359e-12,
            5.711757677865804e-15] AS alpha
    FROM positions JOIN city_zones USING (city_id)
    WHERE abs(lat) <= 84 AND abs(lon - (6 * zone - 183)) <= 10
)
SELECT city_id, lon, lat,
       500000 + 0.9996e0 * 6367449.145823415e0
           * (eta + list_sum(list_transform(alpha, lambda a, j: a * cos(2 * j * xi) * sinh(2 * j * eta)))) AS x,
       0.9996e0 * 6367449.145823415e0
           * (xi + list_sum(list_transform(alpha, lambda a, j: a * sin(2 * j * xi) * cosh(2 * j * eta)))) AS y
FROM on_sphere
