-- uses: checked_staged_fields
SELECT file_path, v['uniqueid'] AS uniqueid, v['timestamp']::TIMESTAMP AS timestamp, v['bus_id']::BIGINT AS bus_id,
       v['heading']::INT AS heading, v['speed']::INT AS speed, v['lon']::DOUBLE AS lon, v['lat']::DOUBLE AS lat,
       v['direction']::INT AS direction, v['gosnum'] AS gosnum, v['bortnum'] AS bortnum, v['probeg']::INT AS probeg,
       v['upload_date']::TIMESTAMP AS upload_date, valid
FROM (
    SELECT file_path, map_from_entries(list((column_name, fitting))) AS v, count(rule) = 0 AS valid
    FROM checked_staged_fields
    WHERE table_name = 'telemetry'
    GROUP BY file_path, line
)
