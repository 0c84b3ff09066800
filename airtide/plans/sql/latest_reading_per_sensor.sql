SELECT * FROM air_quality
QUALIFY row_number() OVER (PARTITION BY city, location, parameter ORDER BY "timestamp" DESC NULLS LAST, created_at DESC NULLS LAST, id DESC NULLS LAST) = 1
