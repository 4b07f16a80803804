-- uses: matched_polls
SELECT DISTINCT seq, source, city, obs_time_utc, stored_version.seq AS stored_seq,
       CASE WHEN stored_version IS NULL THEN 'new' WHEN version > stored_version THEN 'newer'
            WHEN version = stored_version THEN 'same' ELSE 'older' END AS outcome
FROM matched_polls
