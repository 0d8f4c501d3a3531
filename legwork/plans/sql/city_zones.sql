-- Each city's UTM zone, from the mean longitude of its stops.
SELECT city_id, count(*) AS stop_count, least(60, greatest(1, floor((avg(lon) + 186) / 6)))::INT AS zone
FROM stops
GROUP BY city_id
