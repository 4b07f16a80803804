-- uses: lake_rows
SELECT seq, obs_time_utc, source, strftime(obs_time_utc, '%Y-%m-%d') AS dt, strftime(obs_time_utc, '%H') AS "hour"
FROM lake_rows
