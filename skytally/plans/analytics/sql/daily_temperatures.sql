-- uses: readings
SELECT city, obs_date, avg(temp_c) AS mean_temp_c, min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c
FROM readings
WHERE valid_temp_c IS NOT NULL
GROUP BY ALL
