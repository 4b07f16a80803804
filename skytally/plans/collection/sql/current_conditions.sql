-- uses: latest_fetches
SELECT city_slug, city, ingest_ts, temperature, humidity, weather FROM latest_fetches WHERE complete
