-- uses: readings
SELECT *, date_diff('hour', date_trunc('hour', gap_start), date_trunc('hour', gap_end)) - 1 AS empty_hours
FROM (
    SELECT source, city, obs_time_utc AS gap_start,
           lead(obs_time_utc) OVER (PARTITION BY source, city ORDER BY obs_time_utc) AS gap_end
    FROM readings
)
WHERE gap_end > gap_start + INTERVAL 2 HOUR
