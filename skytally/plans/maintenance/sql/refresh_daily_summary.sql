-- uses: readings, lake_rows
SELECT *
FROM (
    SELECT city, obs_date, count(*) AS readings,
           min(valid_temp_c) AS min_temp_c, max(valid_temp_c) AS max_temp_c, avg(valid_temp_c) AS mean_temp_c
    FROM readings
    GROUP BY ALL
)
JOIN (
    SELECT city, obs_time_utc::DATE AS obs_date, bool_or(ingest_ts >= TIMESTAMP '2025-04-03') AS refreshed
    FROM lake_rows
    GROUP BY ALL
) USING (city, obs_date)
