-- uses: read_staged_pings
WITH files AS (
    SELECT file_path,
           regexp_extract(file_path, '/([^/]+)_(\d{1,18})_(\d{4}_\d\d_\d\d)\.csv$', ['city', 'route', 'label']) AS name,
           try_strptime(name['label'], '%Y_%m_%d')::DATE AS day
    FROM staged_files
    WHERE regexp_matches(file_path, '/[^/]*csv[^/]*$')
)
SELECT file_path, if(day IS NULL, NULL, name['city']) AS city,
       if(day IS NULL, NULL, name['route'])::BIGINT AS route_id, day,
       count(valid) AS row_count, count(*) FILTER (valid) AS valid_count,
       count(DISTINCT timestamp::DATE) FILTER (valid) AS distinct_days
FROM files LEFT JOIN read_staged_pings USING (file_path)
GROUP BY ALL
