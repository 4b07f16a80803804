-- uses: good_payloads
SELECT *,
       lower(replace(replace(city, ' ', '_'), 'İ', 'i̇')) AS city_slug,
       json_exists(doc, '$.main.temp') AND json_exists(doc, '$.main.humidity')
           AND json_exists(doc, '$.weather[0].description') AS complete,
       TRY_CAST((doc -> '$.main.temp')::VARCHAR AS DOUBLE) AS temperature,
       TRY_CAST((doc -> '$.main.humidity')::VARCHAR AS DOUBLE) AS humidity,
       if(json_type(doc, '$.weather[0].description') = 'VARCHAR', doc ->> '$.weather[0].description', NULL) AS weather
FROM good_payloads
WHERE source = 'openweathermap'
