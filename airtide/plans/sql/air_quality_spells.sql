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
),
days AS (
    SELECT date, city_name, avg_value,
           CASE WHEN avg_value < 9.1 THEN 'Good' WHEN avg_value < 35.5 THEN 'Moderate'
                WHEN avg_value < 55.5 THEN 'Unhealthy for Sensitive Groups' WHEN avg_value < 125.5 THEN 'Unhealthy'
                WHEN avg_value < 225.5 THEN 'Very Unhealthy' WHEN avg_value IS NOT NULL THEN 'Hazardous' END AS category
    FROM mart_daily_aqi WHERE pollutant_type = 'PM25'
),
starts AS (
    SELECT *, (lag(date) OVER w IS DISTINCT FROM date - INTERVAL 1 DAY OR lag(category) OVER w IS DISTINCT FROM category)::INT AS starts
    FROM days WINDOW w AS (PARTITION BY city_name ORDER BY date)
),
spells AS (SELECT *, sum(starts) OVER (PARTITION BY city_name ORDER BY date) AS spell FROM starts)
SELECT city_name, min(date) AS start_date, max(date) AS end_date, any_value(category) AS category,
       count(*) AS n_days, max(avg_value) AS peak_pm25
FROM spells GROUP BY city_name, spell
