SELECT city, location, parameter FROM air_quality GROUP BY 1, 2, 3 HAVING count(unit) = 0
