-- uses: good_payloads
SELECT response_id, 'weather-data' AS topic, regexp_replace(body, '[\r\n]\s*', '', 'g') AS value,
       CAST(list_unique(json_keys(doc)) AS INTEGER) AS top_level_keys
FROM good_payloads
WHERE source = 'openweathermap'
