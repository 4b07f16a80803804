-- uses: matched_polls
SELECT cycle_id, source, obs_time_utc, held IS NULL AS creates, coalesce(version > held, false) AS modifies
FROM (
    SELECT *, greatest(stored_version, lag(version) OVER (PARTITION BY source, city, obs_time_utc ORDER BY version)) AS held
    FROM matched_polls
)
