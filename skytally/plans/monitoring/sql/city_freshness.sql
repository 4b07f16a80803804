-- uses: lake_rows
SELECT city, source, last_obs_time, date_sub('minute', last_obs_time, TIMESTAMP '2025-04-05') AS age_minutes,
       CASE WHEN age_minutes IS NULL THEN 'never' WHEN age_minutes <= 120 THEN 'fresh' ELSE 'stale' END AS state
FROM (SELECT city, unnest((SELECT list(source) FROM providers)) AS source FROM cities)
LEFT JOIN (
    SELECT city, source, max(obs_time_utc) AS last_obs_time
    FROM lake_rows
    WHERE greatest(ingest_ts, obs_time_utc) <= TIMESTAMP '2025-04-05'
    GROUP BY ALL
) USING (city, source)
