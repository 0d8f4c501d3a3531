-- uses: matched_pings
SELECT *, 1 + count(*) FILTER (stop_before IS NOT NULL AND stop_before IS DISTINCT FROM stop_id)
              OVER (PARTITION BY city_id, day, uniqueid ORDER BY timestamp, bus_id, stop_id NULLS LAST) AS track
FROM (
    SELECT *,
           lag(stop_id)
               OVER (PARTITION BY city_id, day, uniqueid ORDER BY timestamp, bus_id, stop_id NULLS LAST) AS stop_before
    FROM matched_pings
)
