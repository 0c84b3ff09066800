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
mart_combined_daily AS (
    SELECT w.date, w.city_name, w.avg_temperature, w.max_temperature, w.min_temperature, w.total_precipitation,
           w.avg_humidity, w.avg_windspeed, a.avg_value AS avg_pm25, a.max_value AS max_pm25
    FROM mart_daily_weather w
    LEFT JOIN mart_daily_aqi a ON w.date = a.date AND w.city_name = a.city_name AND a.pollutant_type = 'PM25'
)
SELECT check_name, relation, failures, failures <> 0 AS should_warn, failures <> 0 AS should_error FROM (
  SELECT 'not_null_stg_weather_measured_at' AS check_name, 'stg_weather' AS relation, (SELECT count(*) FROM stg_weather WHERE measured_at IS NULL)::BIGINT AS failures
  UNION ALL SELECT 'not_null_stg_weather_city_name' AS check_name, 'stg_weather' AS relation, (SELECT count(*) FROM stg_weather WHERE city_name IS NULL)::BIGINT AS failures
  UNION ALL SELECT 'not_null_stg_weather_temperature_celsius' AS check_name, 'stg_weather' AS relation, (SELECT count(*) FROM stg_weather WHERE temperature_celsius IS NULL)::BIGINT AS failures
  UNION ALL SELECT 'not_null_stg_weather_humidity_pct' AS check_name, 'stg_weather' AS relation, (SELECT count(*) FROM stg_weather WHERE humidity_pct IS NULL)::BIGINT AS failures
  UNION ALL SELECT 'not_null_stg_air_quality_measured_at' AS check_name, 'stg_air_quality' AS relation, (SELECT count(*) FROM stg_air_quality WHERE measured_at IS NULL)::BIGINT AS failures
  UNION ALL SELECT 'not_null_stg_air_quality_city_name' AS check_name, 'stg_air_quality' AS relation, (SELECT count(*) FROM stg_air_quality WHERE city_name IS NULL)::BIGINT AS failures
  UNION ALL SELECT 'not_null_stg_air_quality_pollutant_type' AS check_name, 'stg_air_quality' AS relation, (SELECT count(*) FROM stg_air_quality WHERE pollutant_type IS NULL)::BIGINT AS failures
  UNION ALL SELECT 'not_null_stg_air_quality_measurement_value' AS check_name, 'stg_air_quality' AS relation, (SELECT count(*) FROM stg_air_quality WHERE measurement_value IS NULL)::BIGINT AS failures
  UNION ALL SELECT 'accepted_values_stg_air_quality_pollutant_type', 'stg_air_quality', (SELECT count(DISTINCT pollutant_type) FROM stg_air_quality WHERE pollutant_type IS NOT NULL AND pollutant_type NOT IN ('PM25', 'PM10', 'O3', 'NO2', 'CO', 'SO2'))::BIGINT
  UNION ALL SELECT 'not_null_mart_daily_weather_date' AS check_name, 'mart_daily_weather' AS relation, (SELECT count(*) FROM mart_daily_weather WHERE date IS NULL)::BIGINT AS failures
  UNION ALL SELECT 'not_null_mart_daily_weather_city_name' AS check_name, 'mart_daily_weather' AS relation, (SELECT count(*) FROM mart_daily_weather WHERE city_name IS NULL)::BIGINT AS failures
  UNION ALL SELECT 'not_null_mart_daily_weather_avg_temperature' AS check_name, 'mart_daily_weather' AS relation, (SELECT count(*) FROM mart_daily_weather WHERE avg_temperature IS NULL)::BIGINT AS failures
  UNION ALL SELECT 'not_null_mart_daily_weather_avg_humidity' AS check_name, 'mart_daily_weather' AS relation, (SELECT count(*) FROM mart_daily_weather WHERE avg_humidity IS NULL)::BIGINT AS failures
  UNION ALL SELECT 'unique_combination_mart_daily_weather_date_city_name', 'mart_daily_weather', (SELECT count(*) FROM (SELECT date, city_name FROM mart_daily_weather GROUP BY 1, 2 HAVING count(*) > 1))::BIGINT
  UNION ALL SELECT 'accepted_range_mart_daily_weather_avg_humidity', 'mart_daily_weather', (SELECT count(*) FROM mart_daily_weather WHERE avg_humidity < 0 OR avg_humidity > 100)::BIGINT
  UNION ALL SELECT 'not_null_mart_daily_aqi_date' AS check_name, 'mart_daily_aqi' AS relation, (SELECT count(*) FROM mart_daily_aqi WHERE date IS NULL)::BIGINT AS failures
  UNION ALL SELECT 'not_null_mart_daily_aqi_pollutant_type' AS check_name, 'mart_daily_aqi' AS relation, (SELECT count(*) FROM mart_daily_aqi WHERE pollutant_type IS NULL)::BIGINT AS failures
  UNION ALL SELECT 'not_null_mart_daily_aqi_avg_value' AS check_name, 'mart_daily_aqi' AS relation, (SELECT count(*) FROM mart_daily_aqi WHERE avg_value IS NULL)::BIGINT AS failures
  UNION ALL SELECT 'accepted_values_mart_daily_aqi_pollutant_type', 'mart_daily_aqi', (SELECT count(DISTINCT pollutant_type) FROM mart_daily_aqi WHERE pollutant_type IS NOT NULL AND pollutant_type NOT IN ('PM25', 'PM10', 'O3', 'NO2', 'CO', 'SO2'))::BIGINT
  UNION ALL SELECT 'accepted_range_mart_daily_aqi_avg_value', 'mart_daily_aqi', (SELECT count(*) FROM mart_daily_aqi WHERE avg_value < 0)::BIGINT
  UNION ALL SELECT 'not_null_mart_combined_daily_date' AS check_name, 'mart_combined_daily' AS relation, (SELECT count(*) FROM mart_combined_daily WHERE date IS NULL)::BIGINT AS failures
  UNION ALL SELECT 'not_null_mart_combined_daily_city_name' AS check_name, 'mart_combined_daily' AS relation, (SELECT count(*) FROM mart_combined_daily WHERE city_name IS NULL)::BIGINT AS failures
)
