SELECT DISTINCT unit AS value_field FROM air_quality WHERE unit IN ('ppb', 'ppm')
