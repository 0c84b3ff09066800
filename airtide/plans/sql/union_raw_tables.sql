SELECT 'weather_hourly' AS source_relation, id, "timestamp", city, temperature, humidity, windspeed, precipitation, created_at,
       NULL::VARCHAR AS location, NULL::VARCHAR AS parameter, NULL::DOUBLE AS value, NULL::VARCHAR AS unit FROM weather_hourly
UNION ALL
SELECT 'air_quality', id, "timestamp", city, NULL, NULL, NULL, NULL, created_at, location, parameter, value, unit FROM air_quality
