SELECT *,
       if(json_type(doc, '$.city') = 'VARCHAR', doc ->> '$.city', NULL) AS returned_city,
       if(json_type(doc, '$.obs_time_utc') = 'VARCHAR', doc ->> '$.obs_time_utc', NULL) AS local_time,
       CASE WHEN regexp_full_match(local_time, '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):\d\d?')
            THEN try_strptime(local_time, '%Y-%m-%d %H:%M') END AS wall_clock,
       TRY_CAST((doc -> '$.dt')::VARCHAR AS DOUBLE) AS epoch_seconds,
       CASE WHEN epoch_seconds >= epoch(DATE '0001-01-01') AND epoch_seconds < epoch(DATE '10000-01-01')
            THEN make_timestamp(CAST(epoch_seconds * 1e6 AS BIGINT)) END AS epoch_time,
       TRY_CAST((doc -> '$.temp_c')::VARCHAR AS DOUBLE) AS temp_c,
       TRY_CAST((doc -> '$.wind_kph')::VARCHAR AS DOUBLE) AS wind_kph
FROM (
    SELECT * REPLACE (ingest_ts AT TIME ZONE 'UTC' AS ingest_ts),
           CASE WHEN status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN TRY_CAST(body AS JSON) END AS doc
    FROM provider_polls
)
