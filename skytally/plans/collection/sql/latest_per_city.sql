-- uses: latest_fetches
SELECT city_slug, city, response_id, ingest_ts, body FROM latest_fetches
