WITH stg_air_quality AS (
    SELECT id, "timestamp" AS measured_at, upper(trim(city, ' ')) AS city_name, upper(parameter) AS pollutant_type,
           CASE WHEN isnan(value) THEN NULL ELSE (value::VARCHAR)::DECIMAL(18,2) END AS measurement_value, unit, trim(location, ' ') AS station_name
    FROM air_quality
    WHERE "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AND value >= 0
),
h AS (SELECT measured_at, city_name, station_name,
    max(CASE WHEN pollutant_type = 'PM10' THEN measurement_value END) AS a,
    max(CASE WHEN pollutant_type = 'PM25' THEN measurement_value END) AS b
  FROM stg_air_quality WHERE pollutant_type IN ('PM10', 'PM25') GROUP BY 1, 2, 3)
SELECT measured_at, city_name, station_name, (coalesce(a, 0) - coalesce(b, 0))::DOUBLE AS coarse FROM h WHERE a IS NOT NULL OR b IS NOT NULL
