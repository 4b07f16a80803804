-- uses: union_providers, store_rows
SELECT * EXCLUDE (polled)
FROM (SELECT *, false AS polled FROM store_rows UNION ALL SELECT * EXCLUDE (cycle_id), true FROM union_providers)
QUALIFY row_number() OVER (PARTITION BY source, city, obs_time_utc ORDER BY ingest_ts DESC, seq DESC, polled DESC) = 1
