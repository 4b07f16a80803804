SELECT source, date_trunc('hour', ingest_ts AT TIME ZONE 'UTC') AS hour_start, count(*) AS calls,
       count(*) FILTER (status = 200) AS ok, count(*) FILTER (status IS NULL) AS no_answer,
       count(*) FILTER (status = 404) AS not_found, count(*) FILTER (status = 429) AS rate_limited,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       calls - ok - no_answer - not_found - rate_limited - server_errors AS other_status, ok / calls AS success_rate
FROM (SELECT DISTINCT * FROM provider_polls)
GROUP BY source, hour_start
