-- uses: payload_conditions
SELECT response_id, city, temperature, humidity, weather, strftime(ingest_ts, '%Y-%m-%dT%H:%M:%S.%f') AS "timestamp"
FROM payload_conditions
WHERE complete
