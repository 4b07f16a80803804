-- uses: placed_observations
SELECT * EXCLUDE (cycle_id, folder) FROM placed_observations
