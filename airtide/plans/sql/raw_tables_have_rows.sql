SELECT 'weather_hourly' AS table_name, count(*)::BIGINT AS row_count, count(*) >= 1 AS passed FROM weather_hourly
UNION ALL SELECT 'air_quality', count(*)::BIGINT, count(*) >= 1 FROM air_quality
