SELECT upper(trim(city, ' ')) AS city_name, max("timestamp") AS latest_measured_at,
       (SELECT max("timestamp") FROM weather_hourly) AS table_latest,
       datediff('hour', max("timestamp"), (SELECT max("timestamp") FROM weather_hourly))::BIGINT AS hours_behind
FROM weather_hourly GROUP BY 1
