-- uses: union_providers
SELECT source, city, obs_time_utc, temp_c, humidity, pressure_hpa, wind_speed_ms, condition, ingest_ts, seq,
       count(*) OVER (PARTITION BY source, city, obs_time_utc) AS lake_rows
FROM union_providers
QUALIFY row_number() OVER (PARTITION BY source, city, obs_time_utc ORDER BY ingest_ts DESC, seq DESC) = 1
