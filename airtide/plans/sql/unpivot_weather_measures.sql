SELECT id, "timestamp", city, 'temperature' AS field_name, temperature AS value FROM weather_hourly
UNION ALL SELECT id, "timestamp", city, 'humidity', humidity FROM weather_hourly
UNION ALL SELECT id, "timestamp", city, 'windspeed', windspeed FROM weather_hourly
UNION ALL SELECT id, "timestamp", city, 'precipitation', precipitation FROM weather_hourly
