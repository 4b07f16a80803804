-- uses: named_observations
SELECT cycle_id, source, dt, "hour", count(*) AS row_count, object_prefix FROM named_observations GROUP BY ALL
