-- uses: screened_polls
SELECT source, returned_city AS city, obs_time_utc,
       if(json_type(doc, '$.country') = 'VARCHAR', doc ->> '$.country', NULL) AS country,
       TRY_CAST((doc -> '$.lat')::VARCHAR AS DOUBLE) AS lat,
       TRY_CAST((doc -> '$.lon')::VARCHAR AS DOUBLE) AS lon,
       'current' AS obs_type,
       temp_c,
       TRY_CAST((doc -> '$.humidity')::VARCHAR AS DOUBLE) AS humidity,
       TRY_CAST((doc -> '$.pressure_hpa')::VARCHAR AS DOUBLE) AS pressure_hpa,
       CASE source WHEN 'weatherapi' THEN coalesce(wind_kph, 0) / 3.6::DOUBLE
                   ELSE TRY_CAST((doc -> '$.wind_speed')::VARCHAR AS DOUBLE) END AS wind_speed_ms,
       if(json_type(doc, '$.condition') = 'VARCHAR', doc ->> '$.condition', NULL) AS condition,
       ingest_ts, nullif((doc -> '$.raw')::VARCHAR, 'null') AS raw, seq, cycle_id
FROM screened_polls
WHERE reason IS NULL
