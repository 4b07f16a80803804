-- uses: positions
SELECT a.city, b.city AS neighbour,
       2 * 6371 * asin(sqrt(least(1,
           sin(radians(b.lat - a.lat) / 2) ** 2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
       ))) AS distance_km
FROM positions AS a JOIN positions AS b ON b.lat BETWEEN a.lat - 0.5 AND a.lat + 0.5 AND a.city <> b.city
