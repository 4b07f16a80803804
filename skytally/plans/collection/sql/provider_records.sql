-- uses: good_payloads
SELECT DISTINCT response_id, source,
       if(json_type(city) = 'VARCHAR', city ->> '$', NULL) AS city,
       if(json_type(country) = 'VARCHAR', country ->> '$', NULL) AS country,
       TRY_CAST(lat::VARCHAR AS DOUBLE) AS lat,
       TRY_CAST(lon::VARCHAR AS DOUBLE) AS lon,
       if(json_type(local_time) = 'VARCHAR', local_time ->> '$', NULL) AS local_time,
       if(TRY_CAST(dt::VARCHAR AS DOUBLE) % 1 = 0, TRY_CAST(dt::VARCHAR AS BIGINT), NULL) AS dt,
       TRY_CAST(temp_c::VARCHAR AS DOUBLE) AS temp_c,
       TRY_CAST(humidity::VARCHAR AS DOUBLE) AS humidity,
       TRY_CAST(pressure_hpa::VARCHAR AS DOUBLE) AS pressure_hpa,
       TRY_CAST(wind_kph::VARCHAR AS DOUBLE) AS wind_kph,
       TRY_CAST(wind_speed::VARCHAR AS DOUBLE) AS wind_speed,
       if(json_type(condition) = 'VARCHAR', condition ->> '$', NULL) AS condition
FROM (
    SELECT response_id, source, doc -> '$.location.name' AS city, doc -> '$.location.country' AS country,
           doc -> '$.location.lat' AS lat, doc -> '$.location.lon' AS lon,
           doc -> '$.current.last_updated' AS local_time, doc -> '$.current.temp_c' AS temp_c,
           doc -> '$.current.humidity' AS humidity, doc -> '$.current.pressure_mb' AS pressure_hpa,
           doc -> '$.current.wind_kph' AS wind_kph, doc -> '$.current.condition.text' AS condition
    FROM good_payloads WHERE source = 'weatherapi'
    UNION ALL BY NAME
    SELECT response_id, source, doc -> '$.name' AS city, doc -> '$.sys.country' AS country,
           doc -> '$.coord.lat' AS lat, doc -> '$.coord.lon' AS lon,
           doc -> '$.dt' AS dt, doc -> '$.main.temp' AS temp_c,
           doc -> '$.main.humidity' AS humidity, doc -> '$.main.pressure' AS pressure_hpa,
           doc -> '$.wind.speed' AS wind_speed, doc -> '$.weather[0].description' AS condition
    FROM good_payloads WHERE source = 'openweathermap'
)
