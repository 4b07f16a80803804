-- uses: hourly_temperatures, city_distances
WITH anomalies AS (
    SELECT city, hour_start, temp_c - avg(temp_c) OVER (PARTITION BY city) AS anomaly FROM hourly_temperatures
)
SELECT own.city, own.hour_start, own.anomaly, count(*) AS neighbours, median(other.anomaly) AS neighbour_anomaly
FROM anomalies AS own
JOIN city_distances AS near ON near.city = own.city AND near.distance_km <= 25
JOIN anomalies AS other ON other.city = near.neighbour AND other.hour_start = own.hour_start
GROUP BY own.city, own.hour_start, own.anomaly
HAVING neighbours >= 3 AND round(abs(own.anomaly - neighbour_anomaly), 6) >= 3
