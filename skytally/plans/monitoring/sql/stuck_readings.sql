-- uses: readings
SELECT source, city, min(obs_time_utc) AS first_time, max(obs_time_utc) AS last_time, count(*) AS readings,
       temp_c, humidity, pressure_hpa
FROM (
    SELECT *, row_number() OVER (PARTITION BY source, city ORDER BY obs_time_utc)
                  - row_number() OVER (PARTITION BY source, city, temp_c, humidity, pressure_hpa ORDER BY obs_time_utc) AS run
    FROM readings
    WHERE NOT isnan(temp_c) AND NOT isnan(humidity) AND NOT isnan(pressure_hpa)
)
GROUP BY source, city, temp_c, humidity, pressure_hpa, run
HAVING count(*) >= 4 AND last_time >= first_time + INTERVAL 6 HOUR
