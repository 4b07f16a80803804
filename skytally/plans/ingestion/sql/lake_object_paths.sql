-- uses: named_observations
SELECT seq, object_prefix FROM named_observations
