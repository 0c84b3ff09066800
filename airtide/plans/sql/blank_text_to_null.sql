SELECT id, "timestamp", nullif(city, '') AS city, nullif(location, '') AS location, nullif(parameter, '') AS parameter,
       value, nullif(unit, '') AS unit, created_at FROM air_quality
