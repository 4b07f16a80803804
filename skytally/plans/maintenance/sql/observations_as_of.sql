-- uses: lake_rows
SELECT as_of, source, city, obs_time_utc, temp_c, humidity, pressure_hpa, wind_speed_ms, condition, seq
FROM (
    SELECT *, unnest(generate_series(TIMESTAMP '2025-03-23', TIMESTAMP '2025-04-05', INTERVAL 1 DAY)) AS as_of
    FROM lake_rows
)
WHERE city IS NOT NULL AND ingest_ts <= as_of AND obs_time_utc <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of, source, city ORDER BY obs_time_utc DESC, ingest_ts DESC, seq DESC) = 1
