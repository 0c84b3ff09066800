WITH stg_weather AS (
    SELECT id, "timestamp" AS measured_at, upper(trim(city, ' ')) AS city_name,
           CASE WHEN isnan(temperature) THEN NULL ELSE (temperature::VARCHAR)::DECIMAL(18,2) END AS temperature_celsius,
           CASE WHEN isnan(humidity) THEN NULL ELSE (humidity::VARCHAR)::DECIMAL(18,2) END AS humidity_pct,
           CASE WHEN isnan(windspeed) THEN NULL ELSE (windspeed::VARCHAR)::DECIMAL(18,2) END AS windspeed_kmh,
           CASE WHEN isnan(precipitation) THEN NULL ELSE (precipitation::VARCHAR)::DECIMAL(18,2) END AS precipitation_mm
    FROM weather_hourly
    WHERE "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
),
stg_air_quality AS (
    SELECT id, "timestamp" AS measured_at, upper(trim(city, ' ')) AS city_name, upper(parameter) AS pollutant_type,
           CASE WHEN isnan(value) THEN NULL ELSE (value::VARCHAR)::DECIMAL(18,2) END AS measurement_value, unit, trim(location, ' ') AS station_name
    FROM air_quality
    WHERE "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AND value >= 0
),
mart_daily_weather AS (
    SELECT date_trunc('day', measured_at) AS date, city_name,
           CASE WHEN count(temperature_celsius) = 0 THEN NULL ELSE ((sign((sum(temperature_celsius) * 100)::BIGINT) * ((2 * abs((sum(temperature_celsius) * 100)::BIGINT) + count(temperature_celsius)) // (2 * count(temperature_celsius)))) / 100.0)::DECIMAL(18,2) END AS avg_temperature,
           max(temperature_celsius) AS max_temperature, min(temperature_celsius) AS min_temperature,
           CASE WHEN count(humidity_pct) = 0 THEN NULL ELSE ((sign((sum(humidity_pct) * 100)::BIGINT) * ((2 * abs((sum(humidity_pct) * 100)::BIGINT) + count(humidity_pct)) // (2 * count(humidity_pct)))) / 100.0)::DECIMAL(18,2) END AS avg_humidity,
           CASE WHEN count(windspeed_kmh) = 0 THEN NULL ELSE ((sign((sum(windspeed_kmh) * 100)::BIGINT) * ((2 * abs((sum(windspeed_kmh) * 100)::BIGINT) + count(windspeed_kmh)) // (2 * count(windspeed_kmh)))) / 100.0)::DECIMAL(18,2) END AS avg_windspeed,
           sum(precipitation_mm)::DECIMAL(28,2) AS total_precipitation,
           count(*)::BIGINT AS hourly_readings
    FROM stg_weather GROUP BY 1, 2
),
mart_daily_aqi AS (
    SELECT date_trunc('day', measured_at) AS date, city_name, pollutant_type,
           CASE WHEN count(measurement_value) = 0 THEN NULL ELSE ((sign((sum(measurement_value) * 100)::BIGINT) * ((2 * abs((sum(measurement_value) * 100)::BIGINT) + count(measurement_value)) // (2 * count(measurement_value)))) / 100.0)::DECIMAL(18,2) END AS avg_value,
           max(measurement_value) AS max_value, min(measurement_value) AS min_value,
           count(*)::BIGINT AS reading_count
    FROM stg_air_quality GROUP BY 1, 2, 3
),
a AS (SELECT city_name AS value_field, count(*)::BIGINT AS num_rows FROM mart_daily_weather GROUP BY 1),
b AS (SELECT city_name AS value_field, count(*)::BIGINT AS num_rows FROM mart_daily_aqi WHERE pollutant_type = 'PM25' GROUP BY 1)
(SELECT * FROM a EXCEPT SELECT * FROM b) UNION ALL (SELECT * FROM b EXCEPT SELECT * FROM a)
