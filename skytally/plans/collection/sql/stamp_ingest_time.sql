-- uses: response_documents
SELECT response_id, ingest_ts, strftime(ingest_ts, '%Y-%m-%dT%H:%M:%S.%f') AS "timestamp" FROM response_documents
