WITH stg_weather AS (
    SELECT id, "timestamp" AS measured_at, upper(trim(city, ' ')) AS city_name,
           CASE WHEN isnan(temperature) THEN NULL ELSE (temperature::VARCHAR)::DECIMAL(18,2) END AS temperature_celsius,
           CASE WHEN isnan(humidity) THEN NULL ELSE (humidity::VARCHAR)::DECIMAL(18,2) END AS humidity_pct,
           CASE WHEN isnan(windspeed) THEN NULL ELSE (windspeed::VARCHAR)::DECIMAL(18,2) END AS windspeed_kmh,
           CASE WHEN isnan(precipitation) THEN NULL ELSE (precipitation::VARCHAR)::DECIMAL(18,2) END AS precipitation_mm
    FROM weather_hourly
    WHERE "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
),
a AS (SELECT upper(trim(city, ' ')) AS city_name, count(*) AS n FROM weather_hourly GROUP BY 1),
b AS (SELECT city_name, count(*) AS n FROM stg_weather GROUP BY 1)
SELECT coalesce(a.city_name, b.city_name) AS city_name,
       coalesce(a.n, 0)::BIGINT AS count_a, coalesce(b.n, 0)::BIGINT AS count_b, abs(coalesce(a.n, 0) - coalesce(b.n, 0))::BIGINT AS diff_count
FROM a FULL OUTER JOIN b ON a.city_name IS NOT DISTINCT FROM b.city_name
