SELECT city, tz_name FROM cities
WHERE tz_name IN (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%' OR name = 'UTC')
