SELECT city, count(humidity)::DOUBLE / count(*) AS not_null_proportion FROM weather_hourly GROUP BY city
HAVING count(humidity)::DOUBLE / count(*) < 0.95 OR count(humidity)::DOUBLE / count(*) > 1
