-- uses: hourly_temperatures, nearest_cities
WITH means AS (SELECT city, avg(temp_c) AS mean FROM hourly_temperatures GROUP BY city)
SELECT near.city, other.hour_start, own.mean + avg(other.temp_c - theirs.mean) AS temp_c, count(*) AS neighbours
FROM nearest_cities AS near
JOIN means AS own ON own.city = near.city
JOIN means AS theirs ON theirs.city = near.neighbour
JOIN hourly_temperatures AS other ON other.city = near.neighbour
ANTI JOIN hourly_temperatures AS known ON known.city = near.city AND known.hour_start = other.hour_start
GROUP BY near.city, other.hour_start, own.mean
