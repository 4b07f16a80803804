-- uses: store_rows
SELECT source, city, obs_time_utc, count(*) AS copies,
       count(DISTINCT (temp_c, humidity, pressure_hpa, wind_speed_ms, condition)) AS variants,
       last(seq ORDER BY ingest_ts, seq) AS keep_seq
FROM store_rows
GROUP BY ALL
HAVING copies > 1
