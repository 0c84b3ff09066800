SELECT unnest(generate_series(date_trunc('hour', min("timestamp")), date_trunc('hour', max("timestamp")), INTERVAL 1 HOUR)) AS date_hour FROM weather_hourly
