-- uses: response_documents, payload_conditions
SELECT response_id, if(complete, 'complete', 'incomplete') AS state, temperature, humidity,
       CASE WHEN json_type(doc, '$.weather') = 'ARRAY' THEN [
           if(json_type(entry, '$.description') = 'VARCHAR', entry ->> '$.description', NULL)
           FOR entry IN json_extract(doc, '$.weather[*]')
       ] END AS descriptions
FROM payload_conditions
UNION
SELECT response_id,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'failed'
            WHEN body IS NULL OR regexp_full_match(body, '\s*') OR json(doc)::VARCHAR IN ('null', '{}', '[]') THEN 'empty'
            ELSE 'malformed' END,
       NULL, NULL, NULL
FROM response_documents ANTI JOIN payload_conditions USING (response_id)
WHERE source = 'openweathermap'
