WITH documents AS (
    SELECT DISTINCT topic, partition_no, log_offset, appended_at AT TIME ZONE 'UTC' AS appended_at,
           TRY_CAST(payload AS JSON) AS doc
    FROM topic_records
), fields AS (
    SELECT * EXCLUDE (doc), doc -> '$.city' AS city,
           CASE WHEN regexp_full_match(doc ->> '$.timestamp', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?Z?')
                THEN TRY_CAST(doc ->> '$.timestamp' AS TIMESTAMP) END AS event_time,
           doc -> '$.temperature' AS temperature, doc -> '$.humidity' AS humidity, doc -> '$.weather' AS weather
    FROM documents
    WHERE topic = 'weather_data'
    UNION ALL
    SELECT * EXCLUDE (doc, seconds), doc -> '$.name',
           CASE WHEN seconds >= epoch(DATE '0001-01-01') AND seconds < epoch(DATE '10000-01-01')
                THEN make_timestamp(CAST(seconds * 1e6 AS BIGINT)) END,
           doc -> '$.main.temp', doc -> '$.main.humidity', doc -> '$.weather[0].description'
    FROM (SELECT *, TRY_CAST((doc -> '$.dt')::VARCHAR AS DOUBLE) AS seconds FROM documents)
    WHERE topic = 'weather-data'
)
SELECT topic, partition_no, log_offset, appended_at, city ->> '$' AS city, event_time,
       TRY_CAST(temperature::VARCHAR AS DOUBLE) AS temperature, TRY_CAST(humidity::VARCHAR AS DOUBLE) AS humidity,
       if(json_type(weather) = 'VARCHAR', weather ->> '$', NULL) AS weather
FROM fields
WHERE json_type(fields.city) = 'VARCHAR' AND event_time IS NOT NULL
