WITH stg_weather AS (
    SELECT id, "timestamp" AS measured_at, upper(trim(city, ' ')) AS city_name,
           CASE WHEN isnan(temperature) THEN NULL ELSE (temperature::VARCHAR)::DECIMAL(18,2) END AS temperature_celsius,
           CASE WHEN isnan(humidity) THEN NULL ELSE (humidity::VARCHAR)::DECIMAL(18,2) END AS humidity_pct,
           CASE WHEN isnan(windspeed) THEN NULL ELSE (windspeed::VARCHAR)::DECIMAL(18,2) END AS windspeed_kmh,
           CASE WHEN isnan(precipitation) THEN NULL ELSE (precipitation::VARCHAR)::DECIMAL(18,2) END AS precipitation_mm
    FROM weather_hourly
    WHERE "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
)
SELECT measured_at, city_name, count(*)::BIGINT AS n_records FROM stg_weather GROUP BY 1, 2 HAVING count(*) > 1
