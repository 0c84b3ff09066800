SELECT id, city, location FROM air_quality WHERE trim(location, ' ') = ''
