-- uses: latest_fetches
SELECT city_slug, 'weather_data/' || city_slug || '.json' AS object_key, city, response_id, ingest_ts, body AS document
FROM latest_fetches
