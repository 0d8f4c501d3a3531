SELECT c.id AS city_id, c.name AS city, max(timestamp)::DATE AS last_day,
       count(DISTINCT timestamp::DATE) AS loaded_days,
       coalesce(last_day, DATE '2024-02-29') AS resume_day,
       shared_resume_day, (shared_resume_day - resume_day)::INT AS days_behind
FROM cities c
LEFT JOIN routes r ON r.city_id = c.id
LEFT JOIN telemetry t ON t.bus_id = r.id,
     (SELECT coalesce(max(timestamp)::DATE, DATE '2024-02-29') AS shared_resume_day FROM telemetry)
GROUP BY c.id, c.name, shared_resume_day
