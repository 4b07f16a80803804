-- uses: payload_conditions
SELECT * FROM payload_conditions
QUALIFY row_number() OVER (PARTITION BY city_slug ORDER BY ingest_ts DESC, response_id DESC) = 1
