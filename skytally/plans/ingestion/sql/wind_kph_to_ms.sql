-- uses: poll_documents
SELECT seq, wind_kph, coalesce(wind_kph, 0) / 3.6::DOUBLE AS wind_speed_ms
FROM poll_documents
WHERE source = 'weatherapi' AND doc IS NOT NULL
