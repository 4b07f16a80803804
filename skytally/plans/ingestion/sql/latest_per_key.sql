-- uses: lake_rows
SELECT * FROM lake_rows
QUALIFY row_number() OVER (PARTITION BY source, city, obs_time_utc ORDER BY ingest_ts DESC, seq DESC) = 1
