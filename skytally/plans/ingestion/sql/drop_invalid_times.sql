-- uses: timed_exports
SELECT import_id, source, city, instant AS obs_time_utc, country, lat, lon, obs_type, temp_c, humidity, pressure_hpa,
       wind_speed_ms, condition, ingest_ts AT TIME ZONE 'UTC' AS ingest_ts, raw
FROM timed_exports
WHERE instant IS NOT NULL
