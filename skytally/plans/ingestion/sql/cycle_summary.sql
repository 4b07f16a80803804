-- uses: applied_polls
SELECT cycle_id, started_at AT TIME ZONE 'UTC' AS started_at,
       count(*) FILTER (creates) AS upserted, count(*) FILTER (modifies) AS modified, count(source) AS ops,
       count(DISTINCT source || date_trunc('hour', obs_time_utc)) AS n_files
FROM poll_cycles LEFT JOIN applied_polls USING (cycle_id)
GROUP BY ALL
