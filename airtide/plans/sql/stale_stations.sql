SELECT city, location, max("timestamp") AS most_recent FROM air_quality GROUP BY city, location
HAVING max("timestamp") < (SELECT max("timestamp") FROM air_quality) - INTERVAL 24 HOUR
