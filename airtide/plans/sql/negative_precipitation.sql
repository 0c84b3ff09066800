SELECT id, "timestamp", city, precipitation FROM weather_hourly WHERE precipitation < 0
