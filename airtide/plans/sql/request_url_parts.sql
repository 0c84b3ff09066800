WITH u AS (SELECT request_url FROM weather_feed UNION ALL SELECT request_url FROM aqi_feed),
s AS (SELECT request_url, replace(replace(request_url, 'http://', ''), 'https://', '') AS bare FROM u)
SELECT split_part(split_part(replace(replace(replace(request_url, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1) AS host,
       split_part(CASE WHEN strpos(bare, '/') > 0 THEN substr(bare, strpos(bare, '/') + 1)
                       WHEN strpos(bare, '?') > 0 THEN substr(bare, strpos(bare, '?'))
                       ELSE bare END, '?', 1) AS path,
       nullif(split_part(split_part(request_url, 'latitude=', 2), '&', 1), '') AS latitude,
       count(*)::BIGINT AS n_requests
FROM s GROUP BY 1, 2, 3
