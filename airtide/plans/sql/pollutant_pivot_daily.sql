WITH stg_air_quality AS (
    SELECT id, "timestamp" AS measured_at, upper(trim(city, ' ')) AS city_name, upper(parameter) AS pollutant_type,
           CASE WHEN isnan(value) THEN NULL ELSE (value::VARCHAR)::DECIMAL(18,2) END AS measurement_value, unit, trim(location, ' ') AS station_name
    FROM air_quality
    WHERE "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AND value >= 0
)
SELECT date_trunc('day', measured_at) AS date, city_name,
       sum(CASE WHEN pollutant_type = 'PM25' THEN 1 ELSE 0 END)::BIGINT AS "PM25",
       sum(CASE WHEN pollutant_type = 'PM10' THEN 1 ELSE 0 END)::BIGINT AS "PM10",
       sum(CASE WHEN pollutant_type = 'O3' THEN 1 ELSE 0 END)::BIGINT AS "O3",
       sum(CASE WHEN pollutant_type = 'NO2' THEN 1 ELSE 0 END)::BIGINT AS "NO2",
       sum(CASE WHEN pollutant_type = 'CO' THEN 1 ELSE 0 END)::BIGINT AS "CO",
       sum(CASE WHEN pollutant_type = 'SO2' THEN 1 ELSE 0 END)::BIGINT AS "SO2"
FROM stg_air_quality GROUP BY 1, 2
