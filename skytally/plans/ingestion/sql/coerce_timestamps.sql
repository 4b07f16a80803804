-- uses: timed_exports
SELECT import_id, obs_time_utc AS time_text, instant AS obs_time_utc FROM timed_exports
