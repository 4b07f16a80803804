-- uses: drop_invalid_times
SELECT *, strftime(obs_time_utc, '%Y-%m-%d') AS dt, strftime(obs_time_utc, '%H') AS "hour" FROM drop_invalid_times
