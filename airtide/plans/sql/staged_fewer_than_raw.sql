WITH stg_air_quality AS (
    SELECT id, "timestamp" AS measured_at, upper(trim(city, ' ')) AS city_name, upper(parameter) AS pollutant_type,
           CASE WHEN isnan(value) THEN NULL ELSE (value::VARCHAR)::DECIMAL(18,2) END AS measurement_value, unit, trim(location, ' ') AS station_name
    FROM air_quality
    WHERE "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AND value >= 0
),
a AS (SELECT city_name, count(*) AS n FROM stg_air_quality GROUP BY 1),
b AS (SELECT upper(trim(city, ' ')) AS city_name, count(*) AS n FROM air_quality GROUP BY 1)
SELECT coalesce(a.city_name, b.city_name) AS city_name,
       coalesce(a.n, 0)::BIGINT AS count_a, coalesce(b.n, 0)::BIGINT AS count_b,
       (CASE WHEN coalesce(a.n, 0) > coalesce(b.n, 0) THEN coalesce(a.n, 0) - coalesce(b.n, 0)
             WHEN coalesce(a.n, 0) = coalesce(b.n, 0) THEN 1 ELSE 0 END)::BIGINT AS row_count_delta
FROM a FULL OUTER JOIN b ON a.city_name IS NOT DISTINCT FROM b.city_name
