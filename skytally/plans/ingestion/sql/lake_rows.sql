SELECT source, city, obs_time_utc AT TIME ZONE 'UTC' AS obs_time_utc, country, lat, lon, obs_type, temp_c, humidity,
       pressure_hpa, wind_speed_ms, condition, ingest_ts AT TIME ZONE 'UTC' AS ingest_ts, raw, seq
FROM observation_lake
