SELECT fetch_id AS unique_field, count(*)::BIGINT AS n_records FROM weather_feed WHERE fetch_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
