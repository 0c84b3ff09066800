SELECT parameter AS value, count(*)::BIGINT AS n_records,
       (row_number() OVER (ORDER BY count(*) DESC, parameter ASC NULLS LAST))::INTEGER AS rank
FROM air_quality GROUP BY parameter
