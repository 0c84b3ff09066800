SELECT "timestamp", city, temperature, humidity, windspeed, precipitation FROM weather_hourly
