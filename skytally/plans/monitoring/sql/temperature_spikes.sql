-- uses: readings
SELECT source, city, obs_time_utc, temp_c, lag(temp_c) OVER series AS previous_temp_c, lead(temp_c) OVER series AS next_temp_c
FROM readings
WHERE valid_temp_c IS NOT NULL
WINDOW series AS (PARTITION BY source, city ORDER BY obs_time_utc)
QUALIFY lag(obs_time_utc) OVER series >= obs_time_utc - INTERVAL 2 HOUR
    AND lead(obs_time_utc) OVER series <= obs_time_utc + INTERVAL 2 HOUR
    AND ((round(temp_c - previous_temp_c, 6) >= 8 AND round(temp_c - next_temp_c, 6) >= 8)
        OR (round(temp_c - previous_temp_c, 6) <= -8 AND round(temp_c - next_temp_c, 6) <= -8))
