-- uses: readings
SELECT city, count(*) AS paired_hours, avg(a - b) AS bias, avg(abs(a - b)) AS mae, sqrt(avg((a - b) ** 2)) AS rmse,
       CASE WHEN count(*) >= 3 AND stddev_samp(a) >= 0.001 AND stddev_samp(b) >= 0.001 THEN corr(a, b) END AS correlation
FROM (
    SELECT city, avg(valid_temp_c) FILTER (source = 'weatherapi') AS a,
           avg(valid_temp_c) FILTER (source = 'openweathermap') AS b
    FROM readings
    GROUP BY city, hour_start
)
WHERE a IS NOT NULL AND b IS NOT NULL
GROUP BY city
