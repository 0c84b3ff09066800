SELECT 'aqi_feed' AS source_relation, * FROM aqi_feed UNION ALL SELECT 'weather_feed', * FROM weather_feed
