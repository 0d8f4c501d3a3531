-- uses: readable_ping_responses, column_rules
WITH records AS (
    SELECT fetch_id, day, fetched_at, generate_subscripts(items, 1)::INT AS position, unnest(items) AS item
    FROM (SELECT *, json_extract(body, '$[*]') AS items FROM readable_ping_responses)
), fields AS (
    SELECT fetch_id, day, fetched_at, position, column_name, nullif(item ->> column_name, '') AS raw,
           if(CASE kind
                  WHEN 'text' THEN true
                  WHEN 'double' THEN regexp_full_match(raw, '[-+.\deE]+') AND isfinite(try_cast(raw AS DOUBLE))
                  WHEN 'int' THEN regexp_full_match(raw, '[-+]?\d+(\.0+)?') AND try_cast(raw AS INT) IS NOT NULL
                  WHEN 'bigint' THEN regexp_full_match(raw, '[-+]?\d+(\.0+)?') AND try_cast(raw AS BIGINT) IS NOT NULL
                  ELSE regexp_full_match(raw, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
              END, raw, NULL) AS fitting,
           if(raw IS NULL, NOT required, fitting IS NOT NULL AND coalesce(length(raw) <= max_length, true)) AS sound
    FROM records JOIN column_rules ON table_name = 'telemetry' AND column_name <> 'upload_date'
)
SELECT fetch_id, position, v['uniqueid'] AS uniqueid, day + v['timestamp']::TIME AS timestamp,
       v['bus_id']::BIGINT AS bus_id, v['heading']::INT AS heading, v['speed']::INT AS speed,
       v['lon']::DOUBLE AS lon, v['lat']::DOUBLE AS lat, v['direction']::INT AS direction,
       v['gosnum'] AS gosnum, v['bortnum'] AS bortnum, v['probeg']::INT AS probeg, fetched_at AS upload_date, valid
FROM (
    SELECT fetch_id, day, fetched_at, position, map_from_entries(list((column_name, fitting))) AS v,
           bool_and(sound) AS valid
    FROM fields
    GROUP BY ALL
)
