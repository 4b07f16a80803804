-- uses: hourly_temperatures, positions
WITH nodes AS (
    SELECT city, lat_index::INTEGER AS lat_index, lon_index::INTEGER AS lon_index,
           2 * 6371 * asin(sqrt(least(1,
               sin(radians(lat_index / 4 - lat) / 2) ** 2
                   + cos(radians(lat)) * cos(radians(lat_index / 4)) * sin(radians(lon_index / 4 - lon) / 2) ** 2
           ))) AS km
    FROM (
        SELECT *, unnest(range(-720, 720)) AS lon_index
        FROM (SELECT *, CAST(lat * 4 AS INTEGER) + unnest(range(-2, 3)) AS lat_index FROM positions)
    )
    WHERE lat_index BETWEEN -360 AND 360 AND km <= 30
)
SELECT hour_start, lat_index, lon_index, count(*) AS city_count, weighted_avg(temp_c, 1 / greatest(km, 1) ** 2) AS temp_c
FROM hourly_temperatures JOIN nodes USING (city)
GROUP BY ALL
