-- uses: readings, positions, city_distances
WITH RECURSIVE wet AS (
    SELECT DISTINCT hour_start, city FROM readings SEMI JOIN positions USING (city) WHERE rainy
), links AS MATERIALIZED (
    SELECT wet.hour_start, wet.city, near.neighbour
    FROM wet
    JOIN city_distances AS near ON near.city = wet.city AND near.distance_km <= 25
    JOIN wet AS other ON other.city = near.neighbour AND other.hour_start = wet.hour_start
), reachable AS (
    SELECT hour_start, city, city AS member FROM wet
    UNION
    SELECT reachable.hour_start, reachable.city, links.neighbour
    FROM reachable JOIN links ON links.hour_start = reachable.hour_start AND links.city = reachable.member
)
SELECT hour_start, city, min(member) AS area_name, count(*) AS area_size FROM reachable GROUP BY ALL
