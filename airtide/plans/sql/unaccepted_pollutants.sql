WITH stg_air_quality AS (
    SELECT id, "timestamp" AS measured_at, upper(trim(city, ' ')) AS city_name, upper(parameter) AS pollutant_type,
           CASE WHEN isnan(value) THEN NULL ELSE (value::VARCHAR)::DECIMAL(18,2) END AS measurement_value, unit, trim(location, ' ') AS station_name
    FROM air_quality
    WHERE "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AND value >= 0
)
SELECT pollutant_type AS value_field, count(*)::BIGINT AS n_records FROM stg_air_quality
WHERE pollutant_type IS NOT NULL AND pollutant_type NOT IN ('PM25', 'PM10', 'O3', 'NO2', 'CO', 'SO2') GROUP BY 1
