-- uses: hourly_temperatures
SELECT *, count(*) OVER baseline AS baseline_days, avg(temp_c) OVER baseline AS normal_temp_c,
       CASE WHEN baseline_days >= 3 AND stddev_samp(temp_c) OVER baseline >= 0.001
            THEN (temp_c - normal_temp_c) / stddev_samp(temp_c) OVER baseline END AS z_score
FROM hourly_temperatures
WINDOW baseline AS (PARTITION BY city, hour(hour_start))
