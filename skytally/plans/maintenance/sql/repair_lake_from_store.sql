-- uses: store_rows
SELECT seq, * EXCLUDE (seq), strftime(obs_time_utc, '%Y-%m-%d') AS dt, strftime(obs_time_utc, '%H') AS "hour"
FROM store_rows ANTI JOIN observation_lake USING (seq)
