SELECT * REPLACE (ingest_ts AT TIME ZONE 'UTC' AS ingest_ts) FROM api_responses WHERE status = 200
