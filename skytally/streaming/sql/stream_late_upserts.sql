-- uses: placed_observations, ingest_observations
SELECT late.*, merged.ingest_ts, merged.seq
FROM (
    SELECT source, city, obs_time_utc, dt, "hour", count(DISTINCT seq) AS late_polls
    FROM placed_observations
    WHERE ingest_ts > obs_time_utc + INTERVAL 1 HOUR
    GROUP BY ALL
) AS late
JOIN ingest_observations AS merged
    ON late.source = merged.source AND late.city IS NOT DISTINCT FROM merged.city AND late.obs_time_utc = merged.obs_time_utc
