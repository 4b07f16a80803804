SELECT * REPLACE (ingest_ts AT TIME ZONE 'UTC' AS ingest_ts),
       CASE WHEN status = 200 THEN TRY_CAST(body AS JSON) END AS doc
FROM api_responses
