-- uses: lake_rows
WITH polls AS (
    SELECT *, row_number() OVER history AS position, count(*) OVER (PARTITION BY source, city, obs_time_utc) AS total,
           state IS DISTINCT FROM lag(state) OVER history AS starts_version
    FROM (SELECT DISTINCT *, struct_pack(temp_c, humidity, pressure_hpa, wind_speed_ms, condition) AS state FROM lake_rows)
    WINDOW history AS (PARTITION BY source, city, obs_time_utc ORDER BY ingest_ts, seq)
)
SELECT source, city, obs_time_utc, CAST(row_number() OVER history AS INTEGER) AS version_no,
       temp_c, humidity, pressure_hpa, wind_speed_ms, condition, seq,
       ingest_ts AS valid_from, lead(ingest_ts) OVER history AS valid_to,
       coalesce(lead(position) OVER history, total + 1) - position AS polls
FROM polls
WHERE starts_version
WINDOW history AS (PARTITION BY source, city, obs_time_utc ORDER BY position)
QUALIFY count(*) OVER (PARTITION BY source, city, obs_time_utc) >= 2
