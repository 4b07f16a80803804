-- uses: latest_per_key
SELECT source, city, obs_time_utc, temp_c, humidity, pressure_hpa, wind_speed_ms, condition, seq,
       strftime(obs_time_utc, '%Y-%m-%d') AS dt, strftime(obs_time_utc, '%H') AS "hour"
FROM latest_per_key
WHERE obs_time_utc >= TIMESTAMP '2025-04-01 17:30:00' AND obs_time_utc < TIMESTAMP '2025-04-03 05:15:00'
