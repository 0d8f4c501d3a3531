-- uses: assign_tracks
SELECT city_id, day,
       row_number()
           OVER (PARTITION BY city_id, day ORDER BY uniqueid, timestamp, bus_id, stop_id NULLS LAST)::INT AS position,
       uniqueid, timestamp, bus_id, stop_id, track
FROM assign_tracks
QUALIFY position <= 50
