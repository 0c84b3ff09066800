WITH stg_air_quality AS (
    SELECT id, "timestamp" AS measured_at, upper(trim(city, ' ')) AS city_name, upper(parameter) AS pollutant_type,
           CASE WHEN isnan(value) THEN NULL ELSE (value::VARCHAR)::DECIMAL(18,2) END AS measurement_value, unit, trim(location, ' ') AS station_name
    FROM air_quality
    WHERE "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AND value >= 0
)
SELECT s.id, s.city_name FROM stg_air_quality s
WHERE s.city_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations l WHERE upper(trim(l.name, ' ')) = s.city_name)
