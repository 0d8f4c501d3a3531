-- The halts of vehicles, each with the place that its stop is part of.
-- uses: stop_visits, stop_groups
SELECT v.*, group_id AS place
FROM stop_visits v JOIN stop_groups g ON g.city_id = v.city_id AND g.id = stop_id
WHERE halted
