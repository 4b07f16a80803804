-- uses: city_distances
SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY round(distance_km * 1000), neighbour) AS INTEGER) AS neighbour_no,
       neighbour, distance_km
FROM city_distances
WHERE distance_km <= 50
QUALIFY neighbour_no <= 5
