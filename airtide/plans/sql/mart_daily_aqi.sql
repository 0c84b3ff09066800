WITH stg_air_quality AS (
    SELECT id, "timestamp" AS measured_at, upper(trim(city, ' ')) AS city_name, upper(parameter) AS pollutant_type,
           CASE WHEN isnan(value) THEN NULL ELSE (value::VARCHAR)::DECIMAL(18,2) END AS measurement_value, unit, trim(location, ' ') AS station_name
    FROM air_quality
    WHERE "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AND value >= 0
),
mart_daily_aqi AS (
    SELECT date_trunc('day', measured_at) AS date, city_name, pollutant_type,
           CASE WHEN count(measurement_value) = 0 THEN NULL ELSE ((sign((sum(measurement_value) * 100)::BIGINT) * ((2 * abs((sum(measurement_value) * 100)::BIGINT) + count(measurement_value)) // (2 * count(measurement_value)))) / 100.0)::DECIMAL(18,2) END AS avg_value,
           max(measurement_value) AS max_value, min(measurement_value) AS min_value,
           count(*)::BIGINT AS reading_count
    FROM stg_air_quality GROUP BY 1, 2, 3
)
SELECT * FROM mart_daily_aqi
