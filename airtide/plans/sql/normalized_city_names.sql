WITH c AS (SELECT city FROM weather_hourly UNION ALL SELECT city FROM air_quality)
SELECT city AS raw_city, upper(regexp_replace(replace(city, '-', ' '), '^\s+|\s+$', '', 'g')) AS city_name, count(*)::BIGINT AS n_rows
FROM c GROUP BY city
