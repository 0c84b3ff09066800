SELECT id, md5(strftime("timestamp", '%Y-%m-%d %H:%M:%S') || '-' || city) AS surrogate_key FROM weather_hourly
