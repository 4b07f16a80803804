-- uses: readings
SELECT city, hour_start, count(*) AS readings, count(DISTINCT source) AS sources,
       avg(valid_temp_c) AS mean_temp_c, min(valid_temp_c) AS min_temp_c, max(valid_temp_c) AS max_temp_c,
       avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS mean_humidity,
       avg(pressure_hpa) FILTER (pressure_hpa BETWEEN 850 AND 1100) AS mean_pressure_hpa,
       max(wind_speed_ms) FILTER (wind_speed_ms BETWEEN 0 AND 120) AS max_wind_ms,
       first(tidy_condition ORDER BY votes DESC, tidy_condition) AS condition
FROM (SELECT *, count(tidy_condition) OVER (PARTITION BY city, hour_start, tidy_condition) AS votes FROM readings)
GROUP BY city, hour_start
