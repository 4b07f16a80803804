-- uses: placed_observations
SELECT *, folder || '/batch_' || strftime(started_at AT TIME ZONE 'UTC', '%Y%m%dT%H%M%S') AS object_prefix
FROM placed_observations LEFT JOIN poll_cycles USING (cycle_id)
